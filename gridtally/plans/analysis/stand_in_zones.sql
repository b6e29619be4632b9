-- For each zone, whichever correlates best with it: its national zone, or the mean of its country's other areas.
WITH daily AS (
    SELECT zone_id, split_part(zone_id, '-', 1) AS code, datetime_utc::DATE AS day, avg(co2_intensity_direct) AS carbon
    FROM readings
    WHERE co2_intensity_direct IS NOT NULL
    GROUP BY ALL
), offers AS (
    SELECT a.zone_id, a.day, a.carbon, if(b.zone_id = b.code, b.code, b.code || '-*') AS stand_in, avg(b.carbon) AS offer
    FROM daily a
    JOIN daily b ON a.code = b.code AND a.day = b.day AND a.zone_id <> b.zone_id
    GROUP BY ALL
), pairs AS (
    SELECT zone_id, stand_in, count(*) AS days, corr(carbon, offer) AS correlation
    FROM offers
    GROUP BY zone_id, stand_in
    HAVING count(*) >= 30 AND least(max(carbon) - min(carbon), max(offer) - min(offer)) >= 0.000001
)
SELECT *, round(correlation, 6) >= 0.7 AS reliable
FROM pairs
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY round(correlation, 6) DESC, stand_in) = 1
