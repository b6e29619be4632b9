-- Runs of at least three consecutive hours at or above 400 g/kWh.
WITH high AS (
    SELECT zone_id, datetime_utc, max(co2_intensity_direct) AS carbon
    FROM readings
    WHERE co2_intensity_direct >= 400
    GROUP BY ALL
), numbered AS (
    SELECT *, datetime_utc - to_hours(row_number() OVER (PARTITION BY zone_id ORDER BY datetime_utc)) AS spell
    FROM high
)
SELECT zone_id, min(datetime_utc) AS first_hour, max(datetime_utc) AS last_hour, count(*) AS hours, max(carbon) AS peak
FROM numbered
GROUP BY zone_id, spell
HAVING count(*) >= 3
