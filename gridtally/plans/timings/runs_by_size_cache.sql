-- Yearly run-time statistics by tag_custom, ranked within each measurement and tag_cache.
WITH series AS (
    SELECT measurement, tag_cache, tag_custom,
           date_trunc('year', point_time)::DATE AS window_start,
           avg(field_value) AS mean,
           stddev_samp(field_value) AS stddev,
           count(*) AS count
    FROM run_points
    WHERE field_name = 'query_duration'
      AND tag_api = 'rdd'
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking - 1 AS position
FROM series
WINDOW ranking AS (PARTITION BY measurement, tag_cache ORDER BY round(mean, 6), tag_custom NULLS FIRST, window_start)
