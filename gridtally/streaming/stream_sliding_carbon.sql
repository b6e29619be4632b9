-- Each zone's 24-hour windows, six hours apart, over the distinct messages.
WITH messages AS (
    SELECT DISTINCT *, published_at > datetime_utc + INTERVAL 48 HOURS AS late FROM reading_updates
), windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, datetime_utc) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM messages
)
SELECT zone_id, window_start,
       count(*) FILTER (NOT late) AS messages,
       count(*) FILTER (late) AS late_messages,
       avg(co2_intensity_direct) FILTER (NOT late) AS carbon_mean,
       max(co2_intensity_direct) FILTER (NOT late) AS carbon_max
FROM windowed
GROUP BY ALL
