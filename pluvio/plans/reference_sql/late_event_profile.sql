-- Rows per whole hour of lateness behind the latest earlier-loaded row.
WITH r AS (
    SELECT createdat, max(createdat) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM repo_events WHERE createdat IS NOT NULL
)
SELECT CAST(floor(epoch_us(before - createdat) / 3600000000) AS BIGINT) AS lateness_hours, count(*) AS events
FROM r WHERE before > createdat GROUP BY 1
