-- Each configuration's monthly median against that of its previous month with runs.
WITH months AS (
    SELECT measurement, tag_mode, tag_api, tag_format, tag_cache, tag_custom,
           date_trunc('month', point_time)::DATE AS month_start,
           count(*) AS runs,
           median(field_value) AS median
    FROM run_points
    WHERE field_name = 'query_duration'
    GROUP BY ALL
), compared AS (
    SELECT *, lag(median) OVER configuration AS previous_median
    FROM months
    WINDOW configuration AS (
        PARTITION BY measurement, tag_mode, tag_api, tag_format, tag_cache, tag_custom ORDER BY month_start
    )
)
SELECT *, median / nullif(previous_median, 0) AS ratio, coalesce(round(ratio, 6) > 1.25, false) AS slower
FROM compared
