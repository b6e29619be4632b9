-- The exact quartiles of each metric per country and year.
WITH metrics AS (
    SELECT country, year(datetime_utc)::INTEGER AS year,
           co2_intensity_direct AS carbon, carbon_free_energy_percent AS cfe
    FROM readings
)
SELECT country, year, metric,
       count(*) AS value_count,
       quantile_cont(amount, 0.25) AS p25,
       quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.75) AS p75
FROM metrics UNPIVOT (amount FOR metric IN (carbon, cfe))
GROUP BY ALL
