-- Each zone's five highest and lowest months per metric.
WITH months AS (
    SELECT zone_id, strftime(datetime_utc, '%Y_%m') AS date,
           avg(co2_intensity_direct) AS carbon, avg(carbon_free_energy_percent) AS cfe
    FROM readings
    GROUP BY ALL
), means AS (
    SELECT * FROM months UNPIVOT (mean FOR metric IN (carbon, cfe))
), ranked AS (
    SELECT *, 'top' AS side,
           row_number() OVER (PARTITION BY zone_id, metric ORDER BY round(mean, 6) DESC, date) - 1 AS position
    FROM means
    UNION ALL
    SELECT *, 'bottom', row_number() OVER (PARTITION BY zone_id, metric ORDER BY round(mean, 6), date) - 1
    FROM means
)
SELECT zone_id, metric, side, position, date, mean FROM ranked WHERE position < 5
