-- Recorded and missing cluster runs per label and planned configuration.
WITH setups (tag_api, tag_format, tag_cache) AS (
    VALUES ('df', 'csv', 'True'), ('df', 'parquet', 'True'), ('df', 'avro', 'True'),
           ('sql', 'csv', 'True'), ('sql', 'parquet', 'True'), ('sql', 'avro', 'True'),
           ('rdd', 'csv', 'True'), ('rdd', 'csv', 'False'), ('df', 'csv', 'False'), ('baseline', NULL, NULL)
), configurations AS (
    SELECT unnest(['t_q1', 't_q2']) AS measurement, * FROM setups
), planned AS (
    SELECT unnest((SELECT list_distinct(list(tag_custom)) FROM run_points)) AS tag_custom, * FROM configurations
)
SELECT p.*, count(r.field_name) AS runs, greatest(10 - count(r.field_name), 0) AS missing_runs
FROM planned p
LEFT JOIN (SELECT * FROM run_points WHERE field_name = 'query_duration' AND tag_mode = 'composed') r
  ON r.tag_custom = p.tag_custom
 AND r.measurement = p.measurement
 AND r.tag_api = p.tag_api
 AND r.tag_format IS NOT DISTINCT FROM p.tag_format
 AND r.tag_cache IS NOT DISTINCT FROM p.tag_cache
GROUP BY ALL
