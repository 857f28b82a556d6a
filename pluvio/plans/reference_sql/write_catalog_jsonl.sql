-- Each catalogue line as a compact JSON object with keys mindate, maxdate, name, id; dates as
-- yyyy-MM-ddTHH:mm:ss.SSS+00:00 from the wall-clock part, nulls as JSON null.
WITH typed AS (
    SELECT category AS kind,
           CAST(substr(json_extract_string(record, '$.mindate'), 1, 23) AS TIMESTAMP) AS mindate,
           CAST(substr(json_extract_string(record, '$.maxdate'), 1, 23) AS TIMESTAMP) AS maxdate,
           json_extract_string(record, '$.name') AS name,
           json_extract_string(record, '$.id') AS id
    FROM place_catalog
)
SELECT kind,
       CAST(json_object(
           'mindate', strftime(mindate, '%Y-%m-%dT%H:%M:%S.%g') || '+00:00',
           'maxdate', strftime(maxdate, '%Y-%m-%dT%H:%M:%S.%g') || '+00:00',
           'name', name,
           'id', id) AS VARCHAR) AS line
FROM typed
