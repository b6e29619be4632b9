-- The series, time and fields of the lines of both reports.
WITH yearly AS (
    SELECT 'query_1' || coalesce(',country=' || regexp_replace(
               CASE name WHEN 'Italy' THEN 'IT' WHEN 'Sweden' THEN 'SE' ELSE name END, '([, =])', '\\\1', 'g'
           ), '') AS series,
           epoch_ns(date_trunc('year', datetime_utc)::TIMESTAMP) AS epoch_ns,
           avg(co2_intensity_direct) AS "carbon-mean",
           min(co2_intensity_direct) AS "carbon-min",
           max(co2_intensity_direct) AS "carbon-max",
           avg(carbon_free_energy_percent) AS "cfe-mean",
           min(carbon_free_energy_percent) AS "cfe-min",
           max(carbon_free_energy_percent) AS "cfe-max"
    FROM (SELECT *, nullif(country, '') AS name FROM readings)
    GROUP BY epoch_ns, name
), monthly AS (
    SELECT 'query_2' AS series,
           epoch_ns(date_trunc('month', datetime_utc)::TIMESTAMP) AS epoch_ns,
           avg(co2_intensity_direct) AS "carbon-intensity",
           avg(carbon_free_energy_percent) AS cfe
    FROM readings
    WHERE country = 'Italy'
    GROUP BY epoch_ns
)
SELECT * FROM yearly
UNPIVOT (field_value FOR field_name IN ("carbon-mean", "carbon-min", "carbon-max", "cfe-mean", "cfe-min", "cfe-max"))
UNION ALL
SELECT * FROM monthly
UNPIVOT (field_value FOR field_name IN ("carbon-intensity", cfe))
