SELECT o.load_batch, count(*) AS n_rows,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM supply_obs AS l
         WHERE l.load_batch > o.load_batch
           AND l.country_code IS NOT DISTINCT FROM o.country_code AND l.country_name = o.country_name
           AND l.market_year IS NOT DISTINCT FROM o.market_year AND l.attribute_description = o.attribute_description
           AND l.unit_description IS NOT DISTINCT FROM o.unit_description AND l.value IS NOT DISTINCT FROM o.value
           AND l.reporting_area IS NOT DISTINCT FROM o.reporting_area)) AS n_resent
FROM supply_obs AS o
GROUP BY o.load_batch
