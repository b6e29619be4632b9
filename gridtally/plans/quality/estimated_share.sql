-- Each country's year by status and estimation method.
WITH labelled AS (
    SELECT *,
           year(datetime_utc)::INTEGER AS year,
           CASE data_estimated WHEN true THEN 'estimated' WHEN false THEN 'measured' ELSE 'unknown' END AS status,
           CASE WHEN data_estimated THEN data_estimation_method END AS method
    FROM readings
)
SELECT country, year, status, method,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY country, year) AS share,
       avg(co2_intensity_direct) AS carbon_mean,
       avg(co2_intensity_lifecycle) AS lifecycle_mean,
       avg(carbon_free_energy_percent) AS cfe_mean,
       avg(renewable_energy_percent) AS renewable_mean
FROM labelled
GROUP BY country, year, status, method
