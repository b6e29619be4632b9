-- The readings that break a rule, with the rules they break.
SELECT zone_id, datetime_utc, concat_ws(',',
    CASE WHEN coalesce(country, '') = '' THEN 'no_country' END,
    CASE WHEN co2_intensity_direct IS NULL OR carbon_free_energy_percent IS NULL THEN 'no_metric' END,
    CASE WHEN co2_intensity_direct < 0 OR co2_intensity_lifecycle < 0 THEN 'negative_intensity' END,
    CASE WHEN carbon_free_energy_percent NOT BETWEEN 0 AND 100 OR renewable_energy_percent NOT BETWEEN 0 AND 100
         THEN 'percent_range' END,
    CASE WHEN co2_intensity_lifecycle < co2_intensity_direct THEN 'lifecycle_below_direct' END,
    CASE WHEN renewable_energy_percent > carbon_free_energy_percent THEN 'renewable_above_cfe' END
) AS rules
FROM readings
WHERE rules <> ''
