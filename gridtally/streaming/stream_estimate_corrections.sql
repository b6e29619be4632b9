-- Each estimate with the measurements published within a week after it.
WITH messages AS (
    SELECT DISTINCT * FROM reading_updates WHERE co2_intensity_direct IS NOT NULL
)
SELECT e.update_id AS estimate_id, m.update_id AS measured_id, zone_id, datetime_utc,
       e.data_estimation_method AS method,
       e.co2_intensity_direct AS estimated_carbon,
       m.co2_intensity_direct AS measured_carbon
FROM messages e
JOIN messages m USING (zone_id, datetime_utc)
WHERE e.data_estimated
  AND NOT m.data_estimated
  AND m.published_at BETWEEN e.published_at AND e.published_at + INTERVAL 168 HOURS
