SELECT *, NULL::VARCHAR AS qu_store_code FROM dim_locations
