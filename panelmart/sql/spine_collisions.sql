-- requires: _star
SELECT 'code' AS kind, iso3 AS value, count(*) AS n_lines, arg_min_null(country_name, line_no) AS winner
FROM spine GROUP BY iso3 HAVING count(*) > 1
UNION ALL
SELECT 'match_key', match_key, count(*), arg_max(iso3, line_no)
FROM label_keys WHERE match_key <> '' GROUP BY match_key HAVING count(DISTINCT iso3) >= 2
