-- Hours more than six median absolute deviations from their zone-month's median.
WITH hourly AS (
    SELECT zone_id, datetime_utc, avg(co2_intensity_direct) AS carbon
    FROM readings
    WHERE co2_intensity_direct IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, median(carbon) OVER (PARTITION BY zone_id, date_trunc('month', datetime_utc)) AS median FROM hourly
)
SELECT *, median(abs(carbon - median)) OVER zone_month AS mad
FROM centred
WINDOW zone_month AS (PARTITION BY zone_id, date_trunc('month', datetime_utc))
QUALIFY count(*) OVER zone_month >= 24 AND abs(carbon - median) > 6 * mad + 0.000001
