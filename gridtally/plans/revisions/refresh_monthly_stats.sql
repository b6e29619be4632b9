-- The monthly zone means, computed in full from the revised readings.
WITH newest AS (
    SELECT * FROM reading_updates
    QUALIFY row_number() OVER (PARTITION BY zone_id, datetime_utc ORDER BY published_at DESC, update_id DESC) = 1
), revised AS (
    SELECT * EXCLUDE (update_id, published_at), true AS is_message FROM newest
    UNION ALL
    SELECT *, false FROM readings ANTI JOIN newest USING (zone_id, datetime_utc)
)
SELECT zone_id,
       strftime(datetime_utc, '%Y_%m') AS date,
       count(*) AS row_count,
       avg(co2_intensity_direct) AS carbon_intensity,
       avg(carbon_free_energy_percent) AS cfe,
       bool_or(is_message) AS refreshed
FROM revised
GROUP BY ALL
