-- Readings, distinct stations and measures on the latest successful first page of each place-day.
WITH firsts AS (
    SELECT location_id, day, body FROM weather_pages WHERE status = 200 AND page_offset = 1
    QUALIFY row_number() OVER (PARTITION BY location_id, day ORDER BY fetched_at DESC, page_id DESC) = 1
),
r AS (
    SELECT f.location_id, f.day,
           json_extract_string(f.body, '$.results[' || (g.pos - 1) || '].station') AS station,
           json_extract_string(f.body, '$.results[' || (g.pos - 1) || '].datatype') AS datatype,
           CAST(coalesce(json_extract(f.body, '$.metadata.resultset.count'), '0') AS INTEGER) AS listed
    FROM firsts f,
         LATERAL (SELECT unnest(generate_series(1, coalesce(json_array_length(f.body, '$.results'), 0)::BIGINT)) AS pos) g
)
SELECT location_id, day, count(*) AS readings, count(DISTINCT station) AS stations,
       count(DISTINCT datatype) AS measures, max(listed) AS listed
FROM r GROUP BY 1, 2
