-- requires: _star
, spans AS (
  SELECT m.iso3, o.country_name AS source_name, CAST(min(o.market_year) AS SMALLINT) AS first_year,
         CAST(max(o.market_year) AS SMALLINT) AS last_year, count(*) AS n_rows
  FROM supply_obs o JOIN mapping m ON o.country_name = m.source_name
  WHERE o.market_year IS NOT NULL GROUP BY m.iso3, o.country_name
)
SELECT a.*, EXISTS (SELECT 1 FROM spans b WHERE b.iso3 = a.iso3 AND b.source_name <> a.source_name
                    AND b.first_year <= a.last_year AND b.last_year >= a.first_year) AS overlaps
FROM spans a
