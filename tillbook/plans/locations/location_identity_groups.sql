WITH RECURSIVE holdings AS (
    SELECT * FROM (
        SELECT location_key, toast_loc_id AS code FROM dim_locations
        UNION SELECT location_key, qu_store_code FROM qu_location_crosswalk
        UNION SELECT location_key, r365_code FROM r365_location_crosswalk
    ) SEMI JOIN dim_locations USING (location_key)
), reached (location_key, other) AS (
    SELECT location_key, location_key FROM dim_locations
    UNION
    SELECT r.location_key, b.location_key
    FROM reached r JOIN holdings a ON a.location_key = r.other JOIN holdings b ON b.code = a.code
), members AS (
    SELECT location_key, min(other) AS group_key FROM reached GROUP BY location_key
), sizes AS (
    SELECT group_key, count(DISTINCT location_key) AS group_locations,
           count(DISTINCT code) AS group_codes
    FROM members JOIN holdings USING (location_key)
    GROUP BY group_key
)
SELECT location_key, group_key, group_locations, group_codes
FROM members JOIN sizes USING (group_key)
