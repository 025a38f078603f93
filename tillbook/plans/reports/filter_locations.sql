SELECT f.filter_id, d.location_key
FROM report_filters f
JOIN dim_locations d
    ON (f.brand IS NULL OR f.brand = d.brand)
    AND (f.region IS NULL OR f.region = d.region)
    AND (f.location_key IS NULL OR f.location_key = d.location_key)
