-- The six comparisons of run times, for each field and for all fields mixed.
WITH points AS (
    SELECT * FROM run_points
    UNION ALL
    SELECT * REPLACE (NULL AS field_name) FROM run_points
), chosen AS (
    SELECT *, 'api' AS report, NULL AS fixed, tag_api AS varied FROM points
    WHERE (tag_format = 'csv' OR tag_api = 'baseline') AND tag_cache IS DISTINCT FROM 'True' AND tag_custom = 'country'
    UNION ALL
    SELECT *, 'cache', tag_api, tag_cache FROM points
    WHERE tag_api IN ('rdd', 'df') AND tag_format = 'csv' AND tag_custom = 'region'
    UNION ALL
    SELECT *, 'format', tag_api, tag_format FROM points
    WHERE tag_api IN ('df', 'sql') AND tag_cache IS DISTINCT FROM 'True' AND tag_custom = 'country'
    UNION ALL
    SELECT *, 'size_api', tag_api, tag_custom FROM points
    WHERE (tag_format = 'csv' OR tag_api = 'baseline') AND (tag_cache = 'True' OR tag_api IN ('sql', 'baseline'))
    UNION ALL
    SELECT *, 'size_cache', tag_cache, tag_custom FROM points WHERE tag_api = 'rdd'
    UNION ALL
    SELECT *, 'size_format', tag_format, tag_custom FROM points WHERE tag_api = 'sql'
), series AS (
    SELECT report, field_name, measurement, fixed, varied, date_trunc('year', point_time)::DATE AS window_start,
           avg(field_value) AS mean, stddev_samp(field_value) AS stddev, count(*) AS count
    FROM chosen
    GROUP BY ALL
)
SELECT report, field_name, measurement,
       CASE WHEN report = 'api' THEN varied WHEN report IN ('cache', 'format', 'size_api') THEN fixed END AS tag_api,
       CASE report WHEN 'format' THEN varied WHEN 'size_format' THEN fixed END AS tag_format,
       CASE report WHEN 'cache' THEN varied WHEN 'size_cache' THEN fixed END AS tag_cache,
       CASE WHEN starts_with(report, 'size_') THEN varied END AS tag_custom,
       window_start, mean, stddev, count, row_number() OVER ranking - 1 AS position
FROM series
WINDOW ranking AS (
    PARTITION BY report, field_name, measurement, fixed ORDER BY round(mean, 6), varied NULLS FIRST, window_start
)
