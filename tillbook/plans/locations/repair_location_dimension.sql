SELECT d.location_key, d.location_name, d.brand, d.region, d.toast_loc_id,
       (SELECT min(c.qu_store_code)
        FROM qu_location_crosswalk c
        WHERE c.location_key = d.location_key AND length(c.qu_store_code) <= 10) AS qu_store_code
FROM dim_locations d
