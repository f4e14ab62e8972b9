-- requires: _star
SELECT source_name, CAST(rank AS INTEGER) AS rank, match_key, iso3, CAST(distance AS INTEGER) AS distance FROM (
  SELECT r.source_name, l.match_key, l.iso3, levenshtein(r.match_key, l.match_key) AS distance,
         row_number() OVER (PARTITION BY r.source_name ORDER BY levenshtein(r.match_key, l.match_key), l.match_key) AS rank
  FROM resolution r CROSS JOIN lookup l
  WHERE r.tier <> 'exact' AND r.match_key IS NOT NULL AND r.match_key <> ''
) WHERE rank <= 3
