-- The yearly statistics, one row per field.
WITH stats AS (
    SELECT 'query_1' AS measurement,
           date_trunc('year', datetime_utc)::TIMESTAMP AS point_time,
           CASE name WHEN 'Italy' THEN 'IT' WHEN 'Sweden' THEN 'SE' ELSE name END AS tag_country,
           avg(co2_intensity_direct) AS "carbon-mean",
           min(co2_intensity_direct) AS "carbon-min",
           max(co2_intensity_direct) AS "carbon-max",
           avg(carbon_free_energy_percent) AS "cfe-mean",
           min(carbon_free_energy_percent) AS "cfe-min",
           max(carbon_free_energy_percent) AS "cfe-max"
    FROM (SELECT *, nullif(country, '') AS name FROM readings)
    GROUP BY point_time, name
)
SELECT * FROM stats
UNPIVOT (field_value FOR field_name IN ("carbon-mean", "carbon-min", "carbon-max", "cfe-mean", "cfe-min", "cfe-max"))
