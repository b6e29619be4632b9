-- Each zone-day's three consecutive hours with the lowest mean.
WITH hourly AS (
    SELECT zone_id, datetime_utc, avg(co2_intensity_direct) AS carbon
    FROM readings
    WHERE co2_intensity_direct IS NOT NULL
    GROUP BY ALL
), windows AS (
    SELECT zone_id,
           datetime_utc::DATE AS day,
           datetime_utc AS window_start,
           avg(carbon) OVER three_hours AS window_mean,
           avg(carbon) OVER (PARTITION BY zone_id, datetime_utc::DATE) AS day_mean,
           count(*) OVER three_hours AS length
    FROM hourly
    WINDOW three_hours AS (
        PARTITION BY zone_id, datetime_utc::DATE
        ORDER BY datetime_utc RANGE BETWEEN CURRENT ROW AND INTERVAL 2 HOURS FOLLOWING
    )
)
SELECT * EXCLUDE (length)
FROM windows
WHERE length = 3
QUALIFY row_number() OVER (PARTITION BY zone_id, day ORDER BY round(window_mean, 6), window_start) = 1
