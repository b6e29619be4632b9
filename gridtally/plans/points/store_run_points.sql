-- One row per distinct run record and duration.
WITH records AS (
    SELECT DISTINCT
           run_id,
           date_trunc('millisecond', finished_at) AS point_time,
           measurement,
           nullif(tag_mode, '') AS tag_mode,
           nullif(tag_api, '') AS tag_api,
           nullif(tag_format, '') AS tag_format,
           CASE tag_cache WHEN true THEN 'True' WHEN false THEN 'False' END AS tag_cache,
           CASE tag_coalesce WHEN true THEN 'True' WHEN false THEN 'False' END AS tag_coalesce,
           nullif(tag_custom, '') AS tag_custom,
           round(query_duration, 3) AS query_duration,
           round(fs_duration, 3) AS fs_duration,
           round(influx_duration, 3) AS influx_duration
    FROM run_log
)
SELECT * FROM records
UNPIVOT (field_value FOR field_name IN (query_duration, fs_duration, influx_duration))
