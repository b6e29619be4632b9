-- Each country's national series against the mean of its zones, per month.
WITH national_hours AS (
    SELECT zone_id AS code, datetime_utc, avg(co2_intensity_direct) AS whole
    FROM readings WHERE NOT contains(zone_id, '-') GROUP BY ALL
), zonal_hours AS (
    SELECT split_part(zone_id, '-', 1) AS code, datetime_utc, avg(co2_intensity_direct) AS parts
    FROM readings WHERE contains(zone_id, '-') GROUP BY ALL
)
SELECT code,
       strftime(datetime_utc, '%Y_%m') AS date,
       count(*) AS hours,
       avg(whole) AS national_mean,
       avg(parts) AS zonal_mean,
       avg(abs(whole - parts)) AS mean_gap,
       max(abs(whole - parts)) AS max_gap
FROM national_hours
JOIN zonal_hours USING (code, datetime_utc)
WHERE whole - parts IS NOT NULL
GROUP BY ALL
