-- The absent hours between two successive present hours of a zone.
WITH present AS (
    SELECT DISTINCT zone_id, datetime_utc FROM readings WHERE co2_intensity_direct IS NOT NULL
), steps AS (
    SELECT *, lead(datetime_utc) OVER (PARTITION BY zone_id ORDER BY datetime_utc) AS next_time FROM present
)
SELECT zone_id,
       datetime_utc + INTERVAL 1 HOUR AS gap_start,
       next_time - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', datetime_utc, next_time) - 1 AS hours
FROM steps
WHERE gap_start <= gap_end
