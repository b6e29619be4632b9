-- The mean of each phase over the runs that have all three.
WITH runs AS (
    SELECT point_time, measurement, tag_mode, tag_api, tag_format, tag_cache, tag_coalesce, tag_custom,
           sum(field_value) FILTER (field_name = 'query_duration') AS computing,
           sum(field_value) FILTER (field_name = 'fs_duration') AS saving,
           sum(field_value) FILTER (field_name = 'influx_duration') AS publishing
    FROM run_points
    GROUP BY ALL
)
SELECT measurement, tag_api, tag_format, tag_coalesce,
       count(*) AS runs,
       avg(computing) AS query_mean,
       avg(saving) AS fs_mean,
       avg(publishing) AS influx_mean,
       max(computing + saving + publishing) AS total_max,
       (fs_mean + influx_mean) / nullif(query_mean + fs_mean + influx_mean, 0) AS output_share
FROM runs
WHERE computing + saving + publishing IS NOT NULL
GROUP BY measurement, tag_api, tag_format, tag_coalesce
