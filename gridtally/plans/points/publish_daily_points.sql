-- Each zone's daily statistics, one row per field.
WITH stats AS (
    SELECT 'daily' AS measurement,
           date_trunc('day', datetime_utc)::TIMESTAMP AS point_time,
           zone_id AS tag_zone,
           avg(co2_intensity_direct) AS "carbon-mean",
           min(co2_intensity_direct) AS "carbon-min",
           max(co2_intensity_direct) AS "carbon-max",
           avg(carbon_free_energy_percent) AS "cfe-mean",
           min(carbon_free_energy_percent) AS "cfe-min",
           max(carbon_free_energy_percent) AS "cfe-max"
    FROM readings
    GROUP BY point_time, zone_id
)
SELECT * FROM stats
UNPIVOT (field_value FOR field_name IN ("carbon-mean", "carbon-min", "carbon-max", "cfe-mean", "cfe-min", "cfe-max"))
