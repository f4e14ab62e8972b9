-- requires: _marts
SELECT iso3, market_year AS year, domestic_consumption_kg AS consumption, consumption_5y_ago, cagr_5y FROM panel_growth
