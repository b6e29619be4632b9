-- Each zone with the least zone that chains of strong correlations lead to.
WITH RECURSIVE daily AS (
    SELECT zone_id, split_part(zone_id, '-', 1) AS code, datetime_utc::DATE AS day, avg(co2_intensity_direct) AS carbon
    FROM readings
    WHERE co2_intensity_direct IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT a.zone_id AS zone_a, b.zone_id AS zone_b, count(*) AS days,
           CASE WHEN least(max(a.carbon) - min(a.carbon), max(b.carbon) - min(b.carbon)) >= 0.000001
                THEN corr(a.carbon, b.carbon)
           END AS correlation
    FROM daily a
    JOIN daily b ON a.code = b.code AND a.day = b.day AND a.zone_id < b.zone_id
    GROUP BY zone_a, zone_b
    HAVING count(*) >= 10
), links AS (
    SELECT unnest([zone_a, zone_b]) AS source, unnest([zone_b, zone_a]) AS target
    FROM pairs
    WHERE round(correlation, 6) >= 0.7
), reachable AS (
    SELECT DISTINCT zone_id, zone_id AS reached FROM readings
    UNION
    SELECT zone_id, target FROM reachable JOIN links ON source = reached
)
SELECT zone_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY zone_id
