-- requires: _marts
, spans AS (
  SELECT n.iso3, n.market_year AS year, CAST(n.domestic_consumption_kg - o.domestic_consumption_kg AS DECIMAL(24,4)) AS change_kg,
    CAST(n.population - o.population AS DOUBLE) * (n.kg_per_capita + o.kg_per_capita) / 2 AS population_effect_kg,
    (n.kg_per_capita - o.kg_per_capita) * CAST(n.population + o.population AS DOUBLE) / 2 AS per_head_effect_kg
  FROM have_pc n JOIN have_pc o ON o.iso3 = n.iso3 AND o.market_year = n.market_year - 5
)
SELECT *, CASE WHEN sum(change_kg) OVER w <> 0 THEN CAST(change_kg AS DOUBLE) / CAST(sum(change_kg) OVER w AS DOUBLE) END AS share_of_change
FROM spans WINDOW w AS (PARTITION BY year)
