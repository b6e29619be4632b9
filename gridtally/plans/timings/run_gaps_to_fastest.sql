-- Each configuration's gap to the fastest of its experiment, with Welch's test corrected for all pairs.
WITH configurations AS (
    SELECT measurement, tag_mode, tag_api, tag_format, tag_cache, tag_custom,
           avg(field_value) AS mean, stddev_samp(field_value) AS stddev, count(*) AS count
    FROM run_points
    WHERE field_name = 'query_duration'
    GROUP BY ALL
    HAVING count(*) > 1
), fastest AS (
    SELECT DISTINCT ON (experiment) [measurement, tag_mode, tag_custom] AS experiment, mean, stddev, count
    FROM configurations
    ORDER BY round(mean, 6), tag_api NULLS FIRST, tag_format NULLS FIRST, tag_cache NULLS FIRST
), compared AS (
    SELECT c.*,
           c.mean - f.mean AS gap,
           sqrt(c.stddev ** 2 / c.count + f.stddev ** 2 / f.count) AS gap_error,
           gap_error ** 4 / (c.stddev ** 4 / c.count ** 2 / (c.count - 1) + f.stddev ** 4 / f.count ** 2 / (f.count - 1))
               AS freedom,
           count(*) OVER (PARTITION BY f.experiment) AS rivals
    FROM configurations c
    JOIN fastest f ON [c.measurement, c.tag_mode, c.tag_custom] IS NOT DISTINCT FROM f.experiment
), deviates AS (
    SELECT *, if(gap_error > 0, sqrt((freedom - 0.5) * ln(1 + (gap / gap_error) ** 2 / freedom)), NULL) AS z
    FROM compared
)
SELECT * EXCLUDE (freedom, rivals, z),
       gap > 0.000001 AND (z IS NULL OR rivals * (rivals - 1) * exp(-z * z / 2) < 0.05 * z * sqrt(2 * pi()))
           AS clearly_slower
FROM deviates
