-- Every reading of every successful page, with the page's result-set metadata.
WITH p AS (SELECT * FROM weather_pages WHERE status = 200),
r AS (
    SELECT p.*, g.pos FROM p,
    LATERAL (SELECT unnest(generate_series(1, coalesce(json_array_length(p.body, '$.results'), 0)::BIGINT)) AS pos) g
)
SELECT page_id, location_id, day, page_offset, CAST(pos AS INTEGER) AS position,
       CAST(json_extract_string(body, '$.results[' || (pos - 1) || '].date') AS TIMESTAMP) AS date,
       json_extract_string(body, '$.results[' || (pos - 1) || '].datatype') AS datatype,
       json_extract_string(body, '$.results[' || (pos - 1) || '].station') AS station,
       CAST(json_extract(body, '$.results[' || (pos - 1) || '].value') AS DOUBLE) AS value,
       CAST(coalesce(json_extract(body, '$.metadata.resultset.count'), '0') AS INTEGER) AS rs_count,
       CAST(coalesce(json_extract(body, '$.metadata.resultset.limit'), '0') AS INTEGER) AS rs_limit,
       CAST(coalesce(json_extract(body, '$.metadata.resultset.offset'), '1') AS INTEGER) AS rs_offset
FROM r
