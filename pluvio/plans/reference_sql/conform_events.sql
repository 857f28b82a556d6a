-- Every length, null-id and repeated-id violation of the event log.
SELECT id, 'type' AS field, 'too_long' AS problem, CAST(length(type) AS INTEGER) AS length FROM repo_events WHERE length(type) > 50
UNION ALL
SELECT id, 'repoid' AS field, 'too_long' AS problem, CAST(length(repoid) AS INTEGER) AS length FROM repo_events WHERE length(repoid) > 100
UNION ALL
SELECT id, 'reponame' AS field, 'too_long' AS problem, CAST(length(reponame) AS INTEGER) AS length FROM repo_events WHERE length(reponame) > 250
UNION ALL
SELECT id, 'userid' AS field, 'too_long' AS problem, CAST(length(userid) AS INTEGER) AS length FROM repo_events WHERE length(userid) > 100
UNION ALL
SELECT id, 'username' AS field, 'too_long' AS problem, CAST(length(username) AS INTEGER) AS length FROM repo_events WHERE length(username) > 250
UNION ALL
SELECT id, 'repolanguage' AS field, 'too_long' AS problem, CAST(length(repolanguage) AS INTEGER) AS length FROM repo_events WHERE length(repolanguage) > 50
UNION ALL
SELECT id, 'forkid' AS field, 'too_long' AS problem, CAST(length(forkid) AS INTEGER) AS length FROM repo_events WHERE length(forkid) > 100
UNION ALL
SELECT id, 'forkname' AS field, 'too_long' AS problem, CAST(length(forkname) AS INTEGER) AS length FROM repo_events WHERE length(forkname) > 250
UNION ALL
SELECT id, 'id', 'id_null', NULL FROM repo_events WHERE id IS NULL
UNION ALL
SELECT id, 'id', 'duplicate_id', NULL FROM repo_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
