-- Italy's monthly means and its five highest and lowest months per metric.
WITH means AS (
    SELECT strftime(datetime_utc, '%Y_%m') AS date,
           avg(co2_intensity_direct) AS carbon_intensity,
           avg(carbon_free_energy_percent) AS cfe
    FROM readings
    WHERE country = 'Italy'
    GROUP BY date
), ranked AS (
    SELECT 'by_date' AS report, row_number() OVER (ORDER BY date) - 1 AS position, * FROM means
    UNION ALL
    SELECT 'by_carbon_intensity_top',
           row_number() OVER (ORDER BY round(carbon_intensity, 6) DESC NULLS LAST, date) - 1, * FROM means
    UNION ALL
    SELECT 'by_carbon_intensity_bottom',
           row_number() OVER (ORDER BY round(carbon_intensity, 6) ASC NULLS LAST, date) - 1, * FROM means
    UNION ALL
    SELECT 'by_cfe_top',
           row_number() OVER (ORDER BY round(cfe, 6) DESC NULLS LAST, date) - 1, * FROM means
    UNION ALL
    SELECT 'by_cfe_bottom',
           row_number() OVER (ORDER BY round(cfe, 6) ASC NULLS LAST, date) - 1, * FROM means
)
SELECT * FROM ranked WHERE report = 'by_date' OR position < 5
