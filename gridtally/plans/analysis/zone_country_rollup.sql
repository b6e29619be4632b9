-- The yearly statistics per zone, per country and overall.
SELECT CASE grouping(country, zone_id) WHEN 0 THEN 'zone' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       year, country, zone_id,
       count(*) AS row_count,
       avg(co2_intensity_direct) AS carbon_mean,
       min(co2_intensity_direct) AS carbon_min,
       max(co2_intensity_direct) AS carbon_max,
       avg(carbon_free_energy_percent) AS cfe_mean,
       min(carbon_free_energy_percent) AS cfe_min,
       max(carbon_free_energy_percent) AS cfe_max
FROM (SELECT *, year(datetime_utc)::INTEGER AS year FROM readings)
GROUP BY year, ROLLUP (country, zone_id)
