-- Events per day and actor id over the whole log.
SELECT CAST(createdat AS DATE) AS day, userid, count(*) AS events, count(DISTINCT username) AS usernames,
       min(createdat) AS first_seen, max(createdat) AS last_seen
FROM repo_events GROUP BY 1, 2
