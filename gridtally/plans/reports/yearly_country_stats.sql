-- Both metrics per country and year, with country codes, numbered in report order.
WITH stats AS (
    SELECT strftime(datetime_utc, '%Y') AS date,
           CASE country WHEN 'Italy' THEN 'IT' WHEN 'Sweden' THEN 'SE' ELSE country END AS country,
           avg(co2_intensity_direct) AS carbon_mean,
           min(co2_intensity_direct) AS carbon_min,
           max(co2_intensity_direct) AS carbon_max,
           avg(carbon_free_energy_percent) AS cfe_mean,
           min(carbon_free_energy_percent) AS cfe_min,
           max(carbon_free_energy_percent) AS cfe_max
    FROM readings
    GROUP BY date, readings.country
)
SELECT *, row_number() OVER (ORDER BY country NULLS FIRST, date) - 1 AS position FROM stats
