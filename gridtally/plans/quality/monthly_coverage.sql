-- Rows, hours and missing values in every month of each zone's span.
WITH dated AS (
    SELECT *, date_trunc('month', datetime_utc)::TIMESTAMP AS month FROM readings
), calendar AS (
    SELECT zone_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM dated
    GROUP BY zone_id
)
SELECT zone_id,
       strftime(month, '%Y_%m') AS date,
       count(datetime_utc) AS row_count,
       count(DISTINCT datetime_utc) AS hours,
       24 * day(last_day(month)) - count(DISTINCT datetime_utc) AS missing_hours,
       count(datetime_utc) - count(co2_intensity_direct) AS carbon_nulls,
       count(datetime_utc) - count(carbon_free_energy_percent) AS cfe_nulls
FROM calendar
LEFT JOIN dated USING (zone_id, month)
GROUP BY zone_id, month
