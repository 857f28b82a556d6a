-- Response pages still to request per place-day.
WITH ok AS (SELECT * FROM weather_pages WHERE status = 200),
first AS (
    SELECT location_id, day,
           CAST(coalesce(json_extract(body, '$.metadata.resultset.count'), '0') AS INTEGER) AS cnt,
           CAST(coalesce(json_extract(body, '$.metadata.resultset.limit'), '0') AS INTEGER) AS lim,
           coalesce(json_array_length(body, '$.results'), 0) AS n
    FROM ok WHERE page_offset = 1
    QUALIFY row_number() OVER (PARTITION BY location_id, day ORDER BY fetched_at DESC, page_id DESC) = 1
),
requests AS (SELECT DISTINCT location_id, day FROM weather_pages),
needed AS (
    SELECT r.location_id, r.day, 1 AS page_offset FROM requests r
    WHERE NOT EXISTS (SELECT 1 FROM first f WHERE f.location_id = r.location_id AND f.day = r.day)
    UNION ALL
    SELECT f.location_id, f.day, CAST(1 + f.lim * k AS INTEGER) AS page_offset
    FROM first f, LATERAL (SELECT unnest(generate_series(1, 100000)) AS k) g
    WHERE f.lim > 0 AND f.n > 0 AND 1 + f.lim * k <= f.cnt
)
SELECT DISTINCT location_id, day, page_offset FROM needed n
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.location_id = n.location_id AND ok.day = n.day AND ok.page_offset = n.page_offset)
