-- Stored weather plus first-page PRCP and TAVG of every recorded response, never overwriting.
WITH pages AS (
    SELECT page_id, location_id, day, page_offset, fetched_at, body
    FROM weather_pages WHERE status = 200
),
latest AS (
    SELECT * FROM pages
    QUALIFY row_number() OVER (PARTITION BY location_id, day, page_offset ORDER BY fetched_at DESC, page_id DESC) = 1
),
readings AS (
    SELECT l.location_id, l.day, l.page_offset, r.pos AS position,
           json_extract_string(r.item, '$.datatype') AS datatype,
           json_extract_string(r.item, '$.station') AS station,
           CAST(json_extract(r.item, '$.value') AS DOUBLE) AS value
    FROM latest l,
         LATERAL (SELECT unnest(generate_series(1, coalesce(json_array_length(l.body, '$.results'), 0)::BIGINT)) AS pos) g,
         LATERAL (SELECT json_extract(l.body, '$.results[' || (g.pos - 1) || ']') AS item, g.pos AS pos) r
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY location_id, day ORDER BY page_offset, position) AS rank FROM readings
),
firsts AS (
    SELECT location_id, day, datatype, station, value, rank
    FROM ranked WHERE rank <= 25
    QUALIFY row_number() OVER (PARTITION BY location_id, day, datatype ORDER BY rank) = 1
),
names AS (
    SELECT json_extract_string(record, '$.id') AS location_id,
           min(CASE WHEN category = 'CITY' THEN
                    CASE WHEN position(', ' IN json_extract_string(record, '$.name')) > 0
                         THEN substr(json_extract_string(record, '$.name'), 1, position(', ' IN json_extract_string(record, '$.name')) - 1)
                         ELSE '' END
                    ELSE substr(json_extract_string(record, '$.id'), 6, 2) END) AS location_name
    FROM place_catalog WHERE category IN ('CITY', 'CNTRY') GROUP BY 1
),
fresh AS (
    SELECT CAST(f.day AS TIMESTAMP) AS day, f.datatype,
           CAST(round(CAST(CAST(f.value AS VARCHAR) AS DECIMAL(18, 6)), 2) AS DECIMAL(7, 2)) AS value,
           n.location_name, f.location_id, CAST(0 AS BIGINT) AS count
    FROM firsts f LEFT JOIN names n ON n.location_id = f.location_id
    WHERE f.datatype IN ('PRCP', 'TAVG')
      AND NOT EXISTS (SELECT 1 FROM location_weather w WHERE w.day = CAST(f.day AS TIMESTAMP)
                      AND w.location_id = f.location_id AND w.datatype = f.datatype)
)
SELECT id, datatype, day, value, location_name, location_id, count FROM location_weather
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM location_weather) + row_number() OVER (ORDER BY day, location_id, datatype),
       datatype, day, value, location_name, location_id, count
FROM fresh
