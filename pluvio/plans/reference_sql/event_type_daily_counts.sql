-- Events per day and type with distinct actors.
SELECT CAST(createdat AS DATE) AS day, type, count(*) AS events, count(DISTINCT userid) AS actors
FROM repo_events GROUP BY 1, 2
