-- The hourly values, and straight lines across gaps of up to six hours.
WITH hourly AS (
    SELECT zone_id, datetime_utc, avg(co2_intensity_direct) AS carbon
    FROM readings
    WHERE co2_intensity_direct IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *,
           date_diff('hour', datetime_utc, lead(datetime_utc) OVER series) AS distance,
           lead(carbon) OVER series AS next_carbon
    FROM hourly
    WINDOW series AS (PARTITION BY zone_id ORDER BY datetime_utc)
), missing AS (
    SELECT *, unnest(range(1, distance)) AS step FROM steps WHERE distance <= 7
)
SELECT *, false AS filled FROM hourly
UNION ALL
SELECT zone_id, datetime_utc + to_hours(step), carbon + (next_carbon - carbon) * step / distance, true FROM missing
