-- Stored weather rows per calendar date and place id.
SELECT CAST(day AS DATE) AS date, location_id, count(*) AS stored FROM location_weather GROUP BY 1, 2
