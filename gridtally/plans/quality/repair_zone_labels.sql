-- Every reading with its zone's most frequent country and latest name.
WITH countries AS (
    SELECT zone_id, country AS usual_country
    FROM readings
    WHERE country <> ''
    GROUP BY zone_id, country
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY count(*) DESC, country) = 1
), names AS (
    SELECT zone_id, first(zone_name ORDER BY datetime_utc DESC, zone_name) AS last_name
    FROM readings
    WHERE zone_name <> ''
    GROUP BY zone_id
)
SELECT r.* REPLACE (usual_country AS country, last_name AS zone_name),
       r.country IS DISTINCT FROM usual_country OR r.zone_name IS DISTINCT FROM last_name AS repaired
FROM readings r
LEFT JOIN countries c ON c.zone_id = r.zone_id
LEFT JOIN names n ON n.zone_id = r.zone_id
