-- Repositories with defaults and the first failing rule.
WITH k AS (SELECT id, count(*) AS n FROM repositories WHERE id IS NOT NULL GROUP BY 1)
SELECT r.id, r.name, r.language, coalesce(r.size, 0) AS size, coalesce(r.stars, 0) AS stars,
       coalesce(r.forks, 0) AS forks, coalesce(r.deleted, false) AS deleted,
       CASE WHEN r.name IS NULL THEN 'name_null' WHEN length(r.name) > 200 THEN 'name_too_long'
            WHEN length(r.language) > 50 THEN 'language_too_long' WHEN k.n > 1 THEN 'duplicate_id' END AS reason
FROM repositories r LEFT JOIN k ON k.id = r.id
