-- Both metrics per named country and year.
SELECT country,
       year(datetime_utc)::INTEGER AS year,
       avg(co2_intensity_direct) AS carbon_mean,
       min(co2_intensity_direct) AS carbon_min,
       max(co2_intensity_direct) AS carbon_max,
       avg(carbon_free_energy_percent) AS cfe_mean,
       min(carbon_free_energy_percent) AS cfe_min,
       max(carbon_free_energy_percent) AS cfe_max
FROM readings
WHERE country IS NOT NULL
GROUP BY ALL
