-- How many values were written to each measurement, field and month, and the last written ones that remain.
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
), writes AS (
    SELECT * FROM records
    UNPIVOT (field_value FOR field_name IN (query_duration, fs_duration, influx_duration))
    UNION ALL
    SELECT NULL, * FROM run_points
), fields AS (
    SELECT point_time, measurement, field_name, count(*) AS written,
           first(field_value ORDER BY run_id DESC NULLS LAST) AS field_value
    FROM writes
    GROUP BY point_time, measurement, tag_mode, tag_api, tag_format, tag_cache, tag_coalesce, tag_custom, field_name
)
SELECT measurement, field_name, strftime(point_time, '%Y_%m') AS date,
       sum(written)::BIGINT AS written, count(*) AS kept, sum(field_value) AS value_sum
FROM fields
GROUP BY ALL
