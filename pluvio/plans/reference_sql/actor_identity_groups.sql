-- Connected components of userids linked through shared usernames: every userid reachable
-- from a userid through events sharing a username is in its group.
WITH RECURSIVE
edges AS (SELECT DISTINCT userid, username FROM repo_events WHERE userid IS NOT NULL AND username IS NOT NULL),
ids AS (SELECT DISTINCT userid FROM repo_events WHERE userid IS NOT NULL),
linked AS (SELECT DISTINCT a.userid AS u, b.userid AS v FROM edges a JOIN edges b ON a.username = b.username),
reach(u, v) AS (
    SELECT userid, userid FROM ids
    UNION
    SELECT r.u, l.v FROM reach r JOIN linked l ON l.u = r.v
),
groups AS (SELECT u AS userid, min(v) AS group_key, count(DISTINCT v) AS group_userids FROM reach GROUP BY u),
names AS (
    SELECT r.u AS userid, count(DISTINCT e.username) AS group_usernames
    FROM reach r JOIN edges e ON e.userid = r.v GROUP BY r.u
)
SELECT g.userid, g.group_key, g.group_userids, coalesce(n.group_usernames, 0) AS group_usernames
FROM groups g LEFT JOIN names n ON n.userid = g.userid
