-- requires: _ranking
SELECT r.scenario_id, r.iso3, r.rank, b.rank AS baseline_rank, b.rank - r.rank AS rank_change
FROM scen_ranked r
LEFT JOIN (SELECT iso3, rank FROM scen_ranked WHERE scenario_id = 1) b USING (iso3)
WHERE r.scenario_id <> 1
