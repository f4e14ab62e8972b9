SELECT p.country_code, p.country_name, a.line_no AS spine_line_no, a.iso3_code AS spine_iso3, a.label_en AS spine_label,
       coalesce(a.line_no IS NOT NULL AND lower(p.country_name) = lower(a.label_en), false) AS correct
FROM (SELECT DISTINCT country_code, country_name FROM supply_obs) p
LEFT JOIN area_codes a ON p.country_code IS NOT DISTINCT FROM a.iso2_code
