-- Each country's monthly carbon intensity as first published and as last revised.
WITH zone_hours AS (
    SELECT country, datetime_utc, co2_intensity_direct AS newest,
           first_value(co2_intensity_direct) OVER in_order AS oldest
    FROM (SELECT DISTINCT * FROM reading_updates)
    WINDOW in_order AS (PARTITION BY zone_id, datetime_utc ORDER BY published_at, update_id)
    QUALIFY lead(update_id) OVER in_order IS NULL
)
SELECT country, strftime(datetime_utc, '%Y_%m') AS date, count(*) AS zone_hours,
       count(*) FILTER (oldest IS DISTINCT FROM newest) AS revised_hours,
       avg(oldest) AS first_mean, avg(newest) AS latest_mean, max(abs(newest - oldest)) AS largest_change
FROM zone_hours
GROUP BY ALL
