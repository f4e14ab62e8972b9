-- requires: _star
, ends AS (
  SELECT iso3, max(market_year) AS last FROM fact GROUP BY iso3
),
lines AS (
  SELECT e.iso3, b.back, count(*) AS n,
         regr_slope(ln(CAST(f.domestic_consumption_kg AS DOUBLE)), f.market_year - (e.last - b.back)) AS slope,
         regr_intercept(ln(CAST(f.domestic_consumption_kg AS DOUBLE)), f.market_year - (e.last - b.back)) AS height
  FROM ends e, (VALUES (0), (5)) b(back) JOIN fact f
    ON f.iso3 = e.iso3 AND f.market_year BETWEEN e.last - b.back - 9 AND e.last - b.back AND f.domestic_consumption_kg > 0
  GROUP BY e.iso3, b.back
)
SELECT e.iso3, CAST(h.horizon AS INTEGER) AS horizon, CAST(e.last + h.horizon AS INTEGER) AS year,
       exp(now.height + now.slope * h.horizon) AS forecast_kg,
       exp(past.height + past.slope * h.horizon) / CAST(f.domestic_consumption_kg AS DOUBLE) - 1 AS past_error
FROM ends e CROSS JOIN range(1, 6) h(horizon)
LEFT JOIN lines now ON now.iso3 = e.iso3 AND now.back = 0 AND now.n >= 5
LEFT JOIN lines past ON past.iso3 = e.iso3 AND past.back = 5 AND past.n >= 5
LEFT JOIN fact f ON f.iso3 = e.iso3 AND f.market_year = e.last - 5 + h.horizon AND f.domestic_consumption_kg > 0
