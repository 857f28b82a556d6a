-- Accounts after merging the latest 200 profile per body id; new ids with a held login are rejected.
WITH upd AS (
    SELECT CAST(json_extract(body, '$.id') AS BIGINT) AS id, json_extract_string(body, '$.login') AS login,
           json_extract_string(body, '$.location') AS location
    FROM profile_fetches WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY CAST(json_extract(body, '$.id') AS BIGINT) ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
new AS (SELECT * FROM upd WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM accounts)),
ok AS (
    SELECT * FROM new n
    WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.login = n.login)
      AND (SELECT count(*) FROM new m WHERE m.login = n.login) = 1
)
SELECT a.id, a.login, CASE WHEN u.id IS NOT NULL THEN u.location ELSE a.location END AS location,
       CASE WHEN u.id IS NOT NULL THEN 200 ELSE a.statuscode END AS statuscode,
       a.name, a.company, a.bio, a.type, a.fetched
FROM accounts a LEFT JOIN upd u ON u.id = a.id
UNION ALL
SELECT id, login, location, 200, NULL, NULL, NULL, NULL, NULL FROM ok
