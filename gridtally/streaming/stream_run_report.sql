-- Run-time statistics of the distinct records per configuration and year.
SELECT measurement,
       nullif(tag_api, '') AS tag_api,
       nullif(tag_format, '') AS tag_format,
       CASE tag_cache WHEN true THEN 'True' WHEN false THEN 'False' END AS tag_cache,
       nullif(tag_custom, '') AS tag_custom,
       date_trunc('year', finished_at)::DATE AS window_start,
       avg(round(query_duration, 3)) AS mean,
       stddev_samp(round(query_duration, 3)) AS stddev,
       count(*) AS count
FROM (SELECT DISTINCT * FROM run_log WHERE query_duration IS NOT NULL)
GROUP BY 1, 2, 3, 4, 5, 6
