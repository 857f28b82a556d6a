-- Mean stored daily count on rainy versus dry days per place.
SELECT location_id, count(*) FILTER (WHERE value > 0) AS rainy_days, count(*) FILTER (WHERE value = 0) AS dry_days,
       avg(count) FILTER (WHERE value > 0) AS mean_count_rainy, avg(count) FILTER (WHERE value = 0) AS mean_count_dry
FROM location_weather WHERE datatype = 'PRCP' AND value IS NOT NULL GROUP BY 1
