-- Groups of rows identical in all but id.
SELECT min(id) AS min_id, max(id) AS max_id, count(*) AS copies, type, repoid, reponame, userid, username,
       repolanguage, forkid, forkname, createdat
FROM repo_events GROUP BY ALL HAVING count(*) >= 2
