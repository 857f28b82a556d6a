-- Failed recorded requests per source, day and status.
SELECT 'profile' AS source, CAST(fetched_at AS DATE) AS date, status, count(*) AS attempts, count(DISTINCT login) AS keys
FROM profile_fetches WHERE status NOT IN (200, 404) GROUP BY 1, 2, 3
UNION ALL
SELECT 'weather', CAST(fetched_at AS DATE), status, count(*), count(DISTINCT (location_id, day))
FROM weather_pages WHERE status <> 200 GROUP BY 1, 2, 3
