-- Every country's months, once per format. An empty country is stored as null.
SELECT file_format, nullif(country, '') AS country, strftime(datetime_utc, '%Y_%m') AS date,
       count(*) AS row_count, avg(co2_intensity_direct) AS carbon_intensity, avg(carbon_free_energy_percent) AS cfe
FROM (SELECT unnest(['parquet', 'avro']) AS file_format, * FROM readings)
GROUP BY ALL
