-- requires: _marts
SELECT year, round_even(CAST(world_consumption_kg AS DOUBLE) / 1e9 * 100, 0) / 100 AS million_tonnes
FROM trend WHERE year >= 1990
