-- Sigma clipping. A configuration goes on to another step while its last one found a far value.
WITH RECURSIVE steps AS (
    SELECT struct_pack(measurement, tag_mode, tag_api, tag_format, tag_cache, tag_custom) AS configuration,
           0 AS step,
           field_value AS seconds,
           count(*) OVER (PARTITION BY configuration) AS size
    FROM run_points
    WHERE field_name = 'query_duration'
    UNION ALL
    SELECT configuration, step + 1, seconds, size
    FROM (
        SELECT *,
               abs(seconds - avg(seconds) OVER kept) > 3 * coalesce(stddev_samp(seconds) OVER kept, 0) + 0.000001 AS far
        FROM steps
        WINDOW kept AS (PARTITION BY configuration)
    )
    QUALIFY bool_or(far) OVER (PARTITION BY configuration) AND NOT far
), last_step AS (
    SELECT * FROM steps QUALIFY step = max(step) OVER (PARTITION BY configuration)
), stats AS (
    SELECT configuration, step AS rounds, count(*) AS kept, size - count(*) AS dropped,
           avg(seconds) AS mean, stddev_samp(seconds) AS stddev
    FROM last_step
    GROUP BY configuration, step, size
)
SELECT configuration.*, * EXCLUDE (configuration) FROM stats
