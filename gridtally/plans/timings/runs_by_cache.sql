-- Yearly run-time statistics by tag_cache, ranked within each measurement and tag_api.
WITH series AS (
    SELECT measurement, tag_api, tag_cache,
           date_trunc('year', point_time)::DATE AS window_start,
           avg(field_value) AS mean,
           stddev_samp(field_value) AS stddev,
           count(*) AS count
    FROM run_points
    WHERE field_name = 'query_duration'
      AND tag_api IN ('rdd', 'df')
      AND tag_format = 'csv'
      AND tag_custom = 'region'
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking - 1 AS position
FROM series
WINDOW ranking AS (PARTITION BY measurement, tag_api ORDER BY round(mean, 6), tag_cache NULLS FIRST, window_start)
