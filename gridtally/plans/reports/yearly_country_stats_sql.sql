-- Both metrics per country and year, with full names, numbered in report order.
WITH stats AS (
    SELECT year(datetime_utc)::INTEGER AS year,
           country,
           avg(co2_intensity_direct) AS carbon_mean,
           min(co2_intensity_direct) AS carbon_min,
           max(co2_intensity_direct) AS carbon_max,
           avg(carbon_free_energy_percent) AS cfe_mean,
           min(carbon_free_energy_percent) AS cfe_min,
           max(carbon_free_energy_percent) AS cfe_max
    FROM readings
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY country NULLS FIRST, year) - 1 AS position FROM stats
