-- Distinct top-level keys of the raw catalogue records.
SELECT k AS json_key, count(*) AS records
FROM (SELECT DISTINCT line_no, unnest(json_keys(record)) AS k FROM place_catalog) GROUP BY 1
