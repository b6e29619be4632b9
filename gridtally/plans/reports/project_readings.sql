-- Each reading with its period labels and country code.
SELECT datetime_utc,
       zone_id,
       year(datetime_utc)::INTEGER AS year,
       strftime(datetime_utc, '%m') AS month,
       strftime(datetime_utc, '%Y_%m') AS month_label,
       date_trunc('month', datetime_utc)::TIMESTAMP AS month_start,
       code AS country,
       strftime(datetime_utc, '%Y_') || code AS year_country,
       co2_intensity_direct AS carbon,
       carbon_free_energy_percent AS cfe
FROM (SELECT *, CASE country WHEN 'Italy' THEN 'IT' WHEN 'Sweden' THEN 'SE' ELSE country END AS code FROM readings)
