-- First counted reading per place, day and datatype (rank <= 25).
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
)
SELECT location_id, day, datatype, station, value, CAST(rank AS INTEGER) AS rank FROM firsts
