-- Actors whose stored profile lacks a location and is not marked missing or empty.
WITH ev AS (
    SELECT DISTINCT CAST(createdat AS DATE) AS day, username, userid
    FROM repo_events WHERE createdat >= TIMESTAMP '2020-01-01' AND createdat < TIMESTAMP '2020-04-01'
),
j AS (
    SELECT ev.*, a.login AS stored_login, a.id AS stored_userid, a.location, a.statuscode
    FROM ev LEFT JOIN accounts a ON CAST(a.id AS VARCHAR) = ev.userid
),
kept AS (
    SELECT * FROM j
    WHERE (stored_userid IS NOT NULL AND location IS NULL AND statuscode IS NOT NULL AND statuscode NOT IN (404, 204))
       OR false
),
cands AS (
    SELECT day, username, userid, stored_login, stored_userid, location FROM kept
    QUALIFY row_number() OVER (PARTITION BY day, username ORDER BY userid NULLS LAST) = 1
)
SELECT * FROM cands
