-- All readings numbered in one order.
WITH projected AS (
    SELECT country, datetime_utc, zone_id, co2_intensity_direct AS carbon, carbon_free_energy_percent AS cfe
    FROM readings
)
SELECT row_number() OVER everything - 1 AS position, *
FROM projected
WINDOW everything AS (ORDER BY country NULLS FIRST, datetime_utc, zone_id, carbon NULLS FIRST, cfe NULLS FIRST)
