-- requires: _star
, bt_fact AS (SELECT * FROM fact WHERE market_year <= 2015),
bt_pop AS (SELECT * FROM popfact WHERE year <= 2015),
bt_panel AS (
  SELECT f.*, d.country_name, d.continent, p.population,
         CASE WHEN p.population > 0 THEN CAST(f.domestic_consumption_kg AS DOUBLE) / CAST(p.population AS DOUBLE) END AS kg_per_capita,
         lag(f.domestic_consumption_kg, 5) OVER (PARTITION BY f.iso3 ORDER BY f.market_year) AS c5
  FROM bt_fact f LEFT JOIN dim d USING (iso3) LEFT JOIN bt_pop p ON p.iso3 = f.iso3 AND p.year = f.market_year
),
bt_card AS (
  SELECT iso3, population, domestic_consumption_kg AS size, kg_per_capita,
         coalesce(CASE WHEN c5 > 0 AND domestic_consumption_kg >= 0
                       THEN pow(CAST(domestic_consumption_kg AS DOUBLE) / CAST(c5 AS DOUBLE), 0.2) - 1 END, 0.0) AS g
  FROM bt_panel QUALIFY row_number() OVER (PARTITION BY iso3 ORDER BY market_year DESC) = 1
),
bt_scored AS (
  SELECT iso3, population, kg_per_capita,
    CASE WHEN max(size) OVER () <> min(size) OVER ()
         THEN (CAST(size AS DOUBLE) - CAST(min(size) OVER () AS DOUBLE)) / (CAST(max(size) OVER () AS DOUBLE) - CAST(min(size) OVER () AS DOUBLE)) END AS size_score,
    CASE WHEN max(population) OVER () <> min(population) OVER ()
         THEN (CAST(population AS DOUBLE) - CAST(min(population) OVER () AS DOUBLE)) / (CAST(max(population) OVER () AS DOUBLE) - CAST(min(population) OVER () AS DOUBLE)) END AS population_score
  FROM bt_card
),
bt_have AS (SELECT * FROM bt_panel WHERE kg_per_capita IS NOT NULL),
bt_pcg AS (
  SELECT h.iso3, CASE WHEN b.kg_per_capita > 0 THEN h.kg_per_capita / b.kg_per_capita - 1 END AS growth
  FROM (SELECT * FROM bt_have QUALIFY row_number() OVER (PARTITION BY iso3 ORDER BY market_year DESC) = 1) h
  LEFT JOIN bt_have b ON b.iso3 = h.iso3 AND b.market_year = h.market_year - 5
),
bt_cand AS (
  SELECT s.*, coalesce(s.kg_per_capita, 0.0) AS p, coalesce(g.growth, 0.0) AS gg
  FROM bt_scored s LEFT JOIN bt_pcg g USING (iso3) WHERE s.population >= 20000000
),
bt_comp AS (
  SELECT iso3,
    (0.40 * ((gg - min(gg) OVER ()) / CASE WHEN max(gg) OVER () - min(gg) OVER () = 0 THEN 1.0 ELSE max(gg) OVER () - min(gg) OVER () END)
     + 0.30 * (1.0 - (p - min(p) OVER ()) / CASE WHEN max(p) OVER () - min(p) OVER () = 0 THEN 1.0 ELSE max(p) OVER () - min(p) OVER () END)
     + 0.15 * coalesce(size_score, 0.0) + 0.15 * coalesce(population_score, 0.0)) / 1.0 AS composite
  FROM bt_cand
),
pc_all AS (
  SELECT f.iso3, f.market_year,
         CASE WHEN p.population > 0 THEN CAST(f.domestic_consumption_kg AS DOUBLE) / CAST(p.population AS DOUBLE) END AS kpc
  FROM fact f LEFT JOIN popfact p ON p.iso3 = f.iso3 AND p.year = f.market_year
)
SELECT c.iso3, CAST(row_number() OVER (ORDER BY round_even(c.composite * 1e9, 0) DESC, c.iso3) AS INTEGER) AS rank_as_of,
       c.composite AS composite_as_of,
       CASE WHEN b.kpc > 0 THEN l.kpc / b.kpc - 1 END AS realized_growth
FROM bt_comp c
LEFT JOIN pc_all b ON b.iso3 = c.iso3 AND b.market_year = 2015
LEFT JOIN pc_all l ON l.iso3 = c.iso3 AND l.market_year = 2020
