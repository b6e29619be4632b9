-- Each zone's yearly least-squares line of carbon intensity on carbon-free share.
WITH points AS (
    SELECT zone_id, year(datetime_utc)::INTEGER AS year, co2_intensity_direct AS y, carbon_free_energy_percent AS x
    FROM readings
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT zone_id, year,
       count(*) AS pairs,
       CASE WHEN count(DISTINCT x) > 1 THEN covar_pop(x, y) / var_pop(x) END AS slope,
       avg(y) - slope * avg(x) AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) ** 2 END AS r_squared
FROM points
GROUP BY zone_id, year
