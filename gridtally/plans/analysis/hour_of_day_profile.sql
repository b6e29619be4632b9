-- Each country's average day per year.
WITH profile AS (
    SELECT country, year(datetime_utc)::INTEGER AS year, hour(datetime_utc)::INTEGER AS hour_of_day,
           avg(co2_intensity_direct) AS carbon_mean, avg(carbon_free_energy_percent) AS cfe_mean
    FROM readings
    GROUP BY ALL
)
SELECT *, (carbon_mean - min(carbon_mean) OVER (PARTITION BY country, year) <= 0.000001) IS TRUE AS cleanest
FROM profile
