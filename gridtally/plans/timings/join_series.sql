-- The two reports' yearly run-time statistics for the tags that both have.
WITH series AS (
    SELECT measurement, tag_api, tag_format, tag_custom,
           date_trunc('year', point_time)::DATE AS window_start,
           avg(field_value) AS mean,
           stddev_samp(field_value) AS stddev,
           count(*) AS count
    FROM run_points
    WHERE field_name = 'query_duration'
    GROUP BY ALL
)
SELECT tag_api, tag_format, tag_custom, window_start,
       t1.mean AS mean_t1, t1.stddev AS stddev_t1, t1.count AS count_t1,
       t2.mean AS mean_t2, t2.stddev AS stddev_t2, t2.count AS count_t2
FROM series t1
JOIN series t2 USING (tag_api, tag_format, tag_custom, window_start)
WHERE t1.measurement = 't_q1' AND t2.measurement = 't_q2'
