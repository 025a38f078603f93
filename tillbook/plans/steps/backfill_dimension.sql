-- uses: repair_location_dimension
SELECT *, (SELECT min(r365_code) FROM r365_location_crosswalk c
           WHERE c.location_key = d.location_key) AS r365_code
FROM repair_location_dimension d
