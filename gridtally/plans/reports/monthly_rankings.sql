-- All of Italy's months ranked by each metric.
WITH means AS (
    SELECT strftime(datetime_utc, '%Y_%m') AS date,
           avg(co2_intensity_direct) AS carbon_intensity,
           avg(carbon_free_energy_percent) AS cfe
    FROM readings
    WHERE country = 'Italy'
    GROUP BY date
), ranked AS (
    SELECT 'by_carbon_intensity' AS ranking,
           row_number() OVER (ORDER BY round(carbon_intensity, 6) DESC NULLS LAST, date) - 1 AS position, *
    FROM means
    UNION ALL
    SELECT 'by_cfe', row_number() OVER (ORDER BY round(cfe, 6) DESC NULLS LAST, date) - 1, * FROM means
)
SELECT *, position < 5 AS in_head, position >= (SELECT count(*) FROM means) - 5 AS in_tail FROM ranked
