-- requires: _past
, past_cand AS (
  SELECT sc.scenario_id, sc.w_growth, sc.w_headroom, sc.w_size, sc.w_population, c.*,
    coalesce(c.kg_per_capita, 0.0) AS p, coalesce(g.growth, 0.0) AS gg,
    CASE WHEN b.kg_per_capita > 0 THEN l.kg_per_capita / b.kg_per_capita - 1 END AS realized
  FROM weight_scenarios sc JOIN past_card c ON c.population >= sc.min_population
  LEFT JOIN past_growth g ON g.as_of = c.as_of AND g.iso3 = c.iso3
  LEFT JOIN panel b ON b.iso3 = c.iso3 AND b.market_year = c.as_of
  LEFT JOIN panel l ON l.iso3 = c.iso3 AND l.market_year = c.as_of + 5
),
past_comp AS (
  SELECT *,
    (w_growth * (gg - min(gg) OVER w) / CASE WHEN max(gg) OVER w = min(gg) OVER w THEN 1.0 ELSE max(gg) OVER w - min(gg) OVER w END
     + w_headroom * (1.0 - (p - min(p) OVER w) / CASE WHEN max(p) OVER w = min(p) OVER w THEN 1.0 ELSE max(p) OVER w - min(p) OVER w END)
     + w_size * coalesce(size_score, 0.0) + w_population * coalesce(population_score, 0.0))
    / CASE WHEN w_growth + w_headroom + w_size + w_population = 0 THEN 1.0 ELSE w_growth + w_headroom + w_size + w_population END AS composite
  FROM past_cand WINDOW w AS (PARTITION BY scenario_id, as_of)
),
past_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scenario_id, as_of ORDER BY round_even(composite * 1e9, 0) DESC, iso3) AS rank FROM past_comp
)
SELECT scenario_id, as_of, count(*) AS n_candidates, avg(realized) FILTER (WHERE rank <= 3) AS top_growth, avg(realized) AS field_growth
FROM past_ranked GROUP BY scenario_id, as_of
