-- Typed catalogue lines; the date offset is dropped, not applied.
SELECT line_no, category AS kind, json_extract_string(record, '$.id') AS id, json_extract_string(record, '$.name') AS name,
       CAST(substr(json_extract_string(record, '$.mindate'), 1, 23) AS TIMESTAMP) AS mindate,
       CAST(substr(json_extract_string(record, '$.maxdate'), 1, 23) AS TIMESTAMP) AS maxdate
FROM place_catalog
