-- Least-squares line of stored daily count on precipitation per place.
WITH r AS (SELECT location_id, CAST(value AS DOUBLE) AS x, CAST(count AS DOUBLE) AS y
           FROM location_weather WHERE datatype = 'PRCP' AND value IS NOT NULL),
s AS (SELECT location_id, count(*) AS n, count(DISTINCT x) AS dx, regr_slope(y, x) AS slope,
             regr_intercept(y, x) AS intercept, var_pop(y) AS vy, corr(y, x) AS r FROM r GROUP BY 1)
SELECT location_id, n, slope, intercept, CASE WHEN vy > 0 THEN r * r END AS r2 FROM s WHERE n >= 5 AND dx >= 2
