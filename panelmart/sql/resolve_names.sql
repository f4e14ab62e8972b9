-- requires: _star
SELECT source_name, match_key, tier,
       CASE WHEN tier = 'exact' THEN exact_iso3 WHEN tier = 'override' THEN map_target END AS iso3
FROM resolution
