-- requires: _ranking
SELECT iso3, count(*) AS n_top, CAST(min(rank) AS INTEGER) AS best_rank,
       count(*) = (SELECT count(DISTINCT scenario_id) FROM scen_ranked) AS in_all
FROM scen_ranked WHERE rank <= 3 GROUP BY iso3
