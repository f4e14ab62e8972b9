-- requires: _star
SELECT k.source_name, k.match_key,
       coalesce(k.match_key <> '' AND l.iso3 IS NOT NULL, false) AS hit,
       CASE WHEN k.match_key <> '' AND l.iso3 IS NOT NULL THEN l.iso3 END AS iso3
FROM name_keys k LEFT JOIN lookup l USING (match_key)
