-- Every distinct message with its version and validity period.
SELECT update_id, zone_id, datetime_utc,
       row_number() OVER versions AS version,
       published_at AS valid_from,
       lead(published_at) OVER versions AS valid_to,
       co2_intensity_direct AS carbon,
       carbon_free_energy_percent AS cfe,
       data_estimated
FROM (SELECT DISTINCT * FROM reading_updates)
WINDOW versions AS (PARTITION BY zone_id, datetime_utc ORDER BY published_at, update_id)
