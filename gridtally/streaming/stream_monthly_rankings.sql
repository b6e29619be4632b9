-- Each country's monthly means of the newest messages, and their rankings.
WITH newest AS (
    SELECT * FROM reading_updates
    QUALIFY row_number() OVER (PARTITION BY zone_id, datetime_utc ORDER BY published_at DESC, update_id DESC) = 1
), means AS (
    SELECT country,
           strftime(datetime_utc, '%Y_%m') AS date,
           avg(co2_intensity_direct) AS carbon_intensity,
           avg(carbon_free_energy_percent) AS cfe
    FROM newest
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY country ORDER BY round(carbon_intensity, 6) DESC NULLS LAST, date) - 1
           AS carbon_position,
       row_number() OVER (PARTITION BY country ORDER BY round(cfe, 6) DESC NULLS LAST, date) - 1 AS cfe_position
FROM means
