-- The preferred row of each zone and hour.
SELECT *, count(*) OVER (PARTITION BY zone_id, datetime_utc) AS copies
FROM readings
QUALIFY row_number() OVER (
    PARTITION BY zone_id, datetime_utc
    ORDER BY data_estimated NULLS LAST,
             list_count([
                 co2_intensity_direct, co2_intensity_lifecycle, carbon_free_energy_percent, renewable_energy_percent
             ]) DESC,
             country NULLS LAST, zone_name NULLS LAST,
             co2_intensity_direct NULLS LAST, co2_intensity_lifecycle NULLS LAST,
             carbon_free_energy_percent NULLS LAST, renewable_energy_percent NULLS LAST,
             data_source NULLS LAST, data_estimation_method NULLS LAST
) = 1
