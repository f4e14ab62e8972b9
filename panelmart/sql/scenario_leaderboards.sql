-- requires: _ranking
SELECT scenario_id, rank, iso3, composite FROM scen_ranked WHERE rank <= 12
