-- requires: _ranking
SELECT iso3, pcgrowth_score, headroom_score, size_score, population_score, composite
FROM scen_comp WHERE scenario_id = 1
