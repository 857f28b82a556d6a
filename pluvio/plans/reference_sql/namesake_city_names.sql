-- City names held by several catalogue ids.
WITH c AS (
    SELECT DISTINCT json_extract_string(record, '$.id') AS id, json_extract_string(record, '$.name') AS name
    FROM place_catalog WHERE category = 'CITY'
)
SELECT substr(name, 1, position(', ' IN name) - 1) AS city_name, count(DISTINCT id) AS ids,
       count(DISTINCT substr(id, 6, 2)) AS countries
FROM c WHERE position(', ' IN name) > 0 GROUP BY 1 HAVING count(DISTINCT id) > 1
