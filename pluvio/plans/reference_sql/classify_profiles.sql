-- Each candidate's latest answered profile response as an update with status 200, 204 or 404.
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
       OR (stored_userid IS NULL) OR (location IS NULL AND statuscode IS NULL)
),
cands AS (
    SELECT day, username, userid, stored_login, stored_userid, location FROM kept
    QUALIFY row_number() OVER (PARTITION BY day, username ORDER BY userid NULLS LAST) = 1
),
firsts AS (
    SELECT username, userid AS event_userid, day FROM cands WHERE username IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY day) = 1
),
answers AS (
    SELECT lower(login) AS k, status, fetched_at,
           CASE WHEN status = 200 THEN json_extract_string(body, '$.login') END AS b_login,
           CASE WHEN status = 200 THEN CAST(json_extract(body, '$.id') AS BIGINT) END AS b_id,
           CASE WHEN status = 200 THEN json_extract_string(body, '$.location') END AS b_location
    FROM profile_fetches WHERE status IN (200, 404)
    QUALIFY row_number() OVER (PARTITION BY lower(login) ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
classified AS (
    SELECT f.username, f.event_userid, f.day,
           CASE WHEN a.status = 404 OR (a.status = 200 AND coalesce(a.b_location, '') = '')
                THEN CASE WHEN regexp_full_match(f.event_userid, '[+-]?[0-9]+') THEN TRY_CAST(f.event_userid AS BIGINT) END
                WHEN a.status = 200 THEN a.b_id END AS id,
           CASE WHEN a.status = 404 THEN f.username WHEN a.status = 200 THEN a.b_login END AS login,
           CASE WHEN a.status = 200 THEN a.b_location END AS location,
           CAST(CASE WHEN a.status = 404 THEN 404 WHEN a.status = 200 AND coalesce(a.b_location, '') = '' THEN 204
                     WHEN a.status = 200 THEN 200 END AS INTEGER) AS code
    FROM firsts f LEFT JOIN answers a ON a.k = lower(f.username)
)
SELECT username, event_userid, id, login, location, code FROM classified
