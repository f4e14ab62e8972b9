-- requires: _marts
starts AS (
  SELECT DISTINCT market_year AS as_of FROM fact WHERE market_year + 5 IN (SELECT market_year FROM fact)
),
known AS (
  SELECT s.as_of, p.iso3, p.population, p.kg_per_capita, CAST(p.domestic_consumption_kg AS DOUBLE) AS size
  FROM starts s JOIN panel p ON p.market_year <= s.as_of
  QUALIFY row_number() OVER (PARTITION BY s.as_of, p.iso3 ORDER BY p.market_year DESC) = 1
),
past_card AS (
  SELECT *,
    CASE WHEN max(size) OVER w <> min(size) OVER w THEN (size - min(size) OVER w) / (max(size) OVER w - min(size) OVER w) END AS size_score,
    CASE WHEN max(population) OVER w <> min(population) OVER w
         THEN CAST(population - min(population) OVER w AS DOUBLE) / (max(population) OVER w - min(population) OVER w) END AS population_score
  FROM known WINDOW w AS (PARTITION BY as_of)
),
past_growth AS (
  SELECT h.as_of, h.iso3, CASE WHEN b.kg_per_capita > 0 THEN h.kg_per_capita / b.kg_per_capita - 1 END AS growth
  FROM (SELECT s.as_of, p.* FROM starts s JOIN have_pc p ON p.market_year <= s.as_of
        QUALIFY row_number() OVER (PARTITION BY s.as_of, p.iso3 ORDER BY p.market_year DESC) = 1) h
  LEFT JOIN have_pc b ON b.iso3 = h.iso3 AND b.market_year = h.market_year - 5
)
