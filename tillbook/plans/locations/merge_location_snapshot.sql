-- uses: repair_location_dimension, loaded_locations
SELECT n.*, o.qu_store_code,
       CASE WHEN o.location_key IS NULL THEN 'inserted'
            WHEN n.location_name IS DISTINCT FROM o.location_name
              OR n.brand IS DISTINCT FROM o.brand
              OR n.region IS DISTINCT FROM o.region
              OR n.toast_loc_id IS DISTINCT FROM o.toast_loc_id THEN 'updated'
            ELSE 'unchanged' END AS action
FROM loaded_locations n LEFT JOIN repair_location_dimension o ON o.location_key = n.location_key
UNION ALL
SELECT *, 'absent' FROM repair_location_dimension ANTI JOIN loaded_locations USING (location_key)
