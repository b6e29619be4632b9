-- Italy's monthly means, one row per field.
WITH means AS (
    SELECT 'query_2' AS measurement,
           date_trunc('month', datetime_utc)::TIMESTAMP AS point_time,
           avg(co2_intensity_direct) AS "carbon-intensity",
           avg(carbon_free_energy_percent) AS cfe
    FROM readings
    WHERE country = 'Italy'
    GROUP BY point_time
)
SELECT * FROM means
UNPIVOT (field_value FOR field_name IN ("carbon-intensity", cfe))
