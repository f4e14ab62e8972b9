-- requires: _star
, loads AS (
  SELECT iso3, CAST(market_year AS SMALLINT) AS market_year, load_batch, CAST(sum(coalesce(value, 0)) * 60000 AS DECIMAL(24,4)) AS added
  FROM kept WHERE attribute_description = 'Domestic Consumption' GROUP BY ALL
),
figures AS (
  SELECT l.iso3, l.market_year, l.load_batch,
    (SELECT CAST(sum(e.added) AS DECIMAL(24,4)) FROM loads e
     WHERE e.iso3 = l.iso3 AND e.market_year = l.market_year AND e.load_batch <= l.load_batch) AS figure
  FROM loads l
),
compared AS (SELECT *, lag(figure) OVER (PARTITION BY iso3, market_year ORDER BY load_batch) AS before FROM figures)
SELECT iso3, market_year, CAST(row_number() OVER (PARTITION BY iso3, market_year ORDER BY load_batch) - 1 AS INTEGER) AS revision,
  load_batch, figure AS domestic_consumption_kg, CAST(figure - before AS DECIMAL(24,4)) AS change_kg
FROM compared WHERE figure IS DISTINCT FROM before
