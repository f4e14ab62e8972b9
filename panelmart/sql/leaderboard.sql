-- requires: _ranking
SELECT rank, iso3, country_name, round_even(composite * 1000, 0) / 1000 AS composite,
       round_even(per_capita_growth_5y * 100 * 10, 0) / 10 AS per_capita_growth_pct,
       round_even(kg_per_capita * 100, 0) / 100 AS kg_per_capita, market_size_kg, population
FROM scen_ranked WHERE scenario_id = 1 AND rank <= 12
