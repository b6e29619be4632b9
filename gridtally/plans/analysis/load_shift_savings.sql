-- A three-hour load's mean carbon intensity at any time, in yesterday's cleanest window, and in today's.
WITH hourly AS (
    SELECT zone_id, datetime_utc, datetime_utc::DATE AS day, avg(co2_intensity_direct) AS carbon
    FROM readings
    WHERE co2_intensity_direct IS NOT NULL
    GROUP BY ALL
), windows AS (
    SELECT zone_id, day, datetime_utc AS window_start,
           avg(carbon) OVER three_hours AS window_mean,
           avg(carbon) OVER (PARTITION BY zone_id, day) AS day_mean
    FROM hourly
    WINDOW three_hours AS (
        PARTITION BY zone_id, day ORDER BY datetime_utc RANGE BETWEEN CURRENT ROW AND INTERVAL 2 HOURS FOLLOWING
    )
    QUALIFY count(*) OVER three_hours = 3
), cleanest AS (
    SELECT *
    FROM windows
    QUALIFY row_number() OVER (PARTITION BY zone_id, day ORDER BY round(window_mean, 6), window_start) = 1
)
SELECT today.zone_id, year(today.day)::INTEGER AS year, count(*) AS days, avg(today.day_mean) AS unplanned_mean,
       avg(planned.window_mean) AS planned_mean, avg(today.window_mean) AS best_mean
FROM cleanest today
JOIN cleanest yesterday ON yesterday.zone_id = today.zone_id AND yesterday.day = today.day - 1
JOIN windows planned
  ON planned.zone_id = today.zone_id AND planned.window_start = yesterday.window_start + INTERVAL 1 DAY
GROUP BY ALL
