-- requires: _ranking
SELECT iso3, kg_per_capita, per_capita_growth_5y,
  1.0 - (p - min(p) OVER ()) / CASE WHEN max(p) OVER () - min(p) OVER () = 0 THEN 1.0 ELSE max(p) OVER () - min(p) OVER () END AS headroom_score,
  (gg - min(gg) OVER ()) / CASE WHEN max(gg) OVER () - min(gg) OVER () = 0 THEN 1.0 ELSE max(gg) OVER () - min(gg) OVER () END AS pcgrowth_score
FROM cand WHERE population >= 20000000
