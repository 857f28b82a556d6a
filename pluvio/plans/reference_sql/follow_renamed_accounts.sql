WITH RECURSIVE newest AS (
    SELECT a.id, a.login AS old_login, e.username AS new_login, e.createdat, e.id AS event_id
    FROM accounts a
    JOIN repo_events e ON e.userid = CAST(a.id AS VARCHAR)
    WHERE e.createdat IS NOT NULL AND e.username <> ''
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY e.createdat DESC, e.id DESC) = 1
),
entitled AS (
    SELECT * FROM newest
    QUALIFY row_number() OVER (PARTITION BY new_login ORDER BY createdat DESC, event_id DESC) = 1
),
moving AS (SELECT * FROM entitled WHERE new_login <> old_login),
blocked AS (
    SELECT m.id, m.old_login
    FROM moving m
    JOIN accounts a ON a.login = m.new_login
    WHERE a.id NOT IN (SELECT id FROM moving)
    UNION
    SELECT m.id, m.old_login
    FROM moving m
    JOIN blocked b ON b.old_login = m.new_login
),
renamed AS (SELECT id, new_login FROM moving WHERE id NOT IN (SELECT id FROM blocked))
SELECT a.* REPLACE (
    coalesce(r.new_login, a.login) AS login,
    CASE WHEN r.id IS NULL OR a.statuscode <> 404 THEN a.statuscode END AS statuscode
)
FROM accounts a
LEFT JOIN renamed r ON r.id = a.id
