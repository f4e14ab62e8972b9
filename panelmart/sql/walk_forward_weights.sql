-- requires: _past
, field AS (
  SELECT c.as_of, c.iso3, coalesce(c.size_score, 0.0) AS size_score, coalesce(c.population_score, 0.0) AS population_score,
    coalesce(c.kg_per_capita, 0.0) AS p, coalesce(g.growth, 0.0) AS gg,
    CASE WHEN b.kg_per_capita > 0 THEN l.kg_per_capita / b.kg_per_capita - 1 END AS realized
  FROM past_card c
  LEFT JOIN past_growth g ON g.as_of = c.as_of AND g.iso3 = c.iso3
  LEFT JOIN panel b ON b.iso3 = c.iso3 AND b.market_year = c.as_of
  LEFT JOIN panel l ON l.iso3 = c.iso3 AND l.market_year = c.as_of + 5
  WHERE c.population >= 20000000
),
field_scores AS (
  SELECT *,
    (gg - min(gg) OVER w) / CASE WHEN max(gg) OVER w = min(gg) OVER w THEN 1.0 ELSE max(gg) OVER w - min(gg) OVER w END AS growth_score,
    1.0 - (p - min(p) OVER w) / CASE WHEN max(p) OVER w = min(p) OVER w THEN 1.0 ELSE max(p) OVER w - min(p) OVER w END AS headroom_score
  FROM field WINDOW w AS (PARTITION BY as_of)
),
grid AS (
  SELECT g.i AS g, h.i AS h, s.i AS s, 20 - g.i - h.i - s.i AS p
  FROM range(21) g(i), range(21) h(i), range(21) s(i) WHERE g.i + h.i + s.i <= 20
),
picks AS (
  SELECT g, h, s, grid.p AS p, as_of, realized
  FROM grid CROSS JOIN field_scores f
  QUALIFY row_number() OVER (PARTITION BY g, h, s, as_of ORDER BY
    round_even((g * growth_score + h * headroom_score + s * size_score + grid.p * population_score) / 20 * 1e9, 0) DESC, iso3) <= 3
),
tops AS (SELECT g, h, s, p, as_of, avg(realized) AS top_growth FROM picks GROUP BY ALL),
pasts AS (
  SELECT t.as_of, t.g, t.h, t.s, t.p, t.top_growth, avg(b.top_growth) AS past_growth
  FROM tops t JOIN tops b ON b.g = t.g AND b.h = t.h AND b.s = t.s AND b.as_of + 5 <= t.as_of
  GROUP BY t.as_of, t.g, t.h, t.s, t.p, t.top_growth HAVING avg(b.top_growth) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.as_of ORDER BY round_even(avg(b.top_growth) * 1e9, 0) DESC, t.g DESC, t.h DESC, t.s DESC) = 1
)
SELECT c.as_of, c.g / 20 AS w_growth, c.h / 20 AS w_headroom, c.s / 20 AS w_size, c.p / 20 AS w_population,
       c.past_growth, c.top_growth AS next_growth, d.top_growth AS default_growth
FROM pasts c JOIN tops d ON d.as_of = c.as_of AND d.g = 8 AND d.h = 6 AND d.s = 3
