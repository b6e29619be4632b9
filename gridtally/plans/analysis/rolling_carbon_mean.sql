-- Trailing one-day and one-week means of each zone's hourly values.
WITH hourly AS (
    SELECT zone_id, datetime_utc, avg(co2_intensity_direct) AS carbon
    FROM readings
    WHERE co2_intensity_direct IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       avg(carbon) OVER one_day AS mean_24h, count(*) OVER one_day AS hours_24h,
       avg(carbon) OVER one_week AS mean_168h, count(*) OVER one_week AS hours_168h
FROM hourly
WINDOW one_day AS (PARTITION BY zone_id ORDER BY datetime_utc RANGE INTERVAL 23 HOURS PRECEDING),
       one_week AS (PARTITION BY zone_id ORDER BY datetime_utc RANGE INTERVAL 167 HOURS PRECEDING)
