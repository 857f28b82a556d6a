-- Logins the profile service returned under another id than the stored holder.
WITH pairs AS (
    SELECT json_extract_string(body, '$.login') AS login, CAST(json_extract(body, '$.id') AS BIGINT) AS fetched_id,
           max(fetched_at) AS last_seen
    FROM profile_fetches WHERE status = 200 GROUP BY 1, 2
)
SELECT p.login, a.id AS stored_id, p.fetched_id, p.last_seen
FROM pairs p JOIN accounts a ON a.login = p.login
WHERE a.id IS DISTINCT FROM p.fetched_id
