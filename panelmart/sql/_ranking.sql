-- requires: _marts
cand AS (
  SELECT s.iso3, s.country_name, s.continent, s.population, s.market_size_kg, s.kg_per_capita,
         s.size_score, s.growth_score, s.population_score, g.per_capita_growth_5y,
         coalesce(s.kg_per_capita, 0.0) AS p, coalesce(g.per_capita_growth_5y, 0.0) AS gg
  FROM scorecard s LEFT JOIN pcg g USING (iso3)
),
scen AS (SELECT * FROM weight_scenarios),
scen_cand AS (
  SELECT sc.scenario_id, sc.w_growth, sc.w_headroom, sc.w_size, sc.w_population, c.*
  FROM scen sc JOIN cand c ON c.population >= sc.min_population
),
scen_scored AS (
  SELECT *,
    1.0 - (p - min(p) OVER w) / CASE WHEN max(p) OVER w - min(p) OVER w = 0 THEN 1.0 ELSE max(p) OVER w - min(p) OVER w END AS headroom_score,
    (gg - min(gg) OVER w) / CASE WHEN max(gg) OVER w - min(gg) OVER w = 0 THEN 1.0 ELSE max(gg) OVER w - min(gg) OVER w END AS pcgrowth_score
  FROM scen_cand WINDOW w AS (PARTITION BY scenario_id)
),
scen_comp AS (
  SELECT *,
    (w_growth * pcgrowth_score + w_headroom * headroom_score + w_size * coalesce(size_score, 0.0)
     + w_population * coalesce(population_score, 0.0))
    / CASE WHEN w_growth + w_headroom + w_size + w_population = 0 THEN 1.0 ELSE w_growth + w_headroom + w_size + w_population END AS composite
  FROM scen_scored
),
scen_ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY scenario_id ORDER BY round_even(composite * 1e9, 0) DESC, iso3) AS INTEGER) AS rank
  FROM scen_comp
)
