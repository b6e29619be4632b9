-- The same summary of each zone for all three formats.
WITH zones AS (
    SELECT nullif(zone_id, '') AS zone_id, nullif(country, '') AS country, nullif(zone_name, '') AS zone_name,
           count(*) AS row_count,
           min(datetime_utc) AS first_time,
           max(datetime_utc) AS last_time,
           avg(co2_intensity_direct) AS carbon_mean,
           avg(carbon_free_energy_percent) AS cfe_mean,
           count(*) FILTER (data_estimated) AS estimated_rows
    FROM readings
    GROUP BY 1, 2, 3
)
SELECT unnest(['csv', 'parquet', 'avro']) AS file_format, * FROM zones
