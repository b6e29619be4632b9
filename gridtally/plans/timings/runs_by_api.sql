-- Yearly run-time statistics by tag_api, ranked within each measurement.
WITH series AS (
    SELECT measurement, tag_api,
           date_trunc('year', point_time)::DATE AS window_start,
           avg(field_value) AS mean,
           stddev_samp(field_value) AS stddev,
           count(*) AS count
    FROM run_points
    WHERE field_name = 'query_duration'
      AND (tag_format = 'csv' OR tag_api = 'baseline')
      AND tag_cache IS DISTINCT FROM 'True'
      AND tag_custom = 'country'
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking - 1 AS position
FROM series
WINDOW ranking AS (PARTITION BY measurement ORDER BY round(mean, 6), tag_api NULLS FIRST, window_start)
