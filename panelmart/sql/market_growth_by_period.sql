-- requires: _star
SELECT f.iso3, f.market_year AS year, f.domestic_consumption_kg AS consumption, b.domestic_consumption_kg AS consumption_5y_ago,
       CASE WHEN b.domestic_consumption_kg > 0 AND f.domestic_consumption_kg >= 0
            THEN pow(CAST(f.domestic_consumption_kg AS DOUBLE) / CAST(b.domestic_consumption_kg AS DOUBLE), 0.2) - 1 END AS cagr_5y
FROM fact f LEFT JOIN fact b ON b.iso3 = f.iso3 AND b.market_year = f.market_year - 5
