-- uses: repair_location_dimension
WITH keyed AS (
    SELECT *, (SELECT min(r365_code) FROM r365_location_crosswalk c
               WHERE c.location_key = d.location_key) AS r365_code
    FROM repair_location_dimension d
), codes AS (
    SELECT DISTINCT *, unnest([toast_loc_id, qu_store_code, r365_code]) AS code FROM keyed
), reached AS (
    SELECT *, location_code IN (toast_loc_id, qu_store_code) AS was_reached
    FROM codes
    LEFT JOIN r365_gl_entries ON location_code = code AND account_code BETWEEN 5000 AND 6999
)
SELECT location_key, r365_code,
       count(*) FILTER (was_reached) AS entries_before,
       count(account_code) AS entries_after,
       coalesce(sum(-amount) FILTER (was_reached), 0)::DECIMAL(23,2) AS cost_before,
       coalesce(sum(-amount), 0)::DECIMAL(23,2) AS cost_after
FROM reached
GROUP BY ALL
