-- Each reading ranked within its country and year.
WITH carbon_values AS (
    SELECT country, year(datetime_utc)::INTEGER AS year, datetime_utc, zone_id, co2_intensity_direct AS carbon
    FROM readings
    WHERE carbon IS NOT NULL
)
SELECT country, year,
       row_number() OVER (PARTITION BY country, year ORDER BY carbon DESC, datetime_utc, zone_id) - 1 AS position,
       datetime_utc, zone_id, carbon,
       cume_dist() OVER (PARTITION BY country, year ORDER BY carbon DESC) AS share_at_or_above
FROM carbon_values
