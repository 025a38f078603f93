-- uses: declared_columns
WITH lines AS (
    SELECT *, split_part(file_name, '/', 1) AS table_name,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           END AS fields
    FROM export_lines
    WHERE contains(file_name, '/') AND table_name IN (SELECT table_name FROM declared_columns)
), cells AS (
    SELECT file_name, line_no, table_name, place,
           nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '') AS text
    FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM lines)
), named AS (
    SELECT file_name, place, d.name, data_type, width
    FROM cells c LEFT JOIN declared_columns d ON d.table_name = c.table_name AND d.name = c.text
    WHERE line_no = 1
), headers AS (
    SELECT file_name, count(*) AS field_count
    FROM named
    GROUP BY file_name
    HAVING count(DISTINCT name) = count(*)
), parsed AS (
    SELECT file_name, line_no, map_from_entries(list((name, text))) AS cell,
           bool_or(length(text) > width) AS is_too_long,
           bool_or(text IS NOT NULL AND NOT CASE data_type
               WHEN 'date' THEN text ~ '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND text >= '0001'
                   AND try_cast(text AS DATE) IS NOT NULL
               WHEN 'int' THEN text ~ '-?[0-9]+' AND try_cast(text AS INT) IS NOT NULL
               WHEN 'bigint' THEN text ~ '-?[0-9]+' AND try_cast(text AS BIGINT) IS NOT NULL
               WHEN 'amount' THEN text ~ '-?[0-9]+([.][0-9]+)?'
                   AND coalesce(abs(try_cast(text AS DECIMAL(38,2))) < 10000000000, false)
               ELSE true END) AS is_misspelt
    FROM cells JOIN named USING (file_name, place) SEMI JOIN headers USING (file_name)
    GROUP BY file_name, line_no
), judged AS (
    SELECT file_name, line_no, table_name, line_text, cell,
           CASE WHEN field_count IS NULL THEN 'header'
                WHEN len(fields) IS DISTINCT FROM field_count THEN 'shape'
                WHEN is_misspelt THEN 'type'
                WHEN is_too_long THEN 'width' END AS fault,
           try_cast(cell['location_key'] AS BIGINT) AS location_key
    FROM lines LEFT JOIN headers USING (file_name) LEFT JOIN parsed USING (file_name, line_no)
    WHERE line_no != 1 AND line_text != ''
)
SELECT *, CASE WHEN fault IS NOT NULL THEN fault
               WHEN table_name = 'dim_locations'
                   AND (location_key IS NULL OR row_number() OVER same_key > 1) THEN 'key'
          END AS reason
FROM judged
WINDOW same_key AS (PARTITION BY table_name, fault, location_key ORDER BY file_name, line_no)
