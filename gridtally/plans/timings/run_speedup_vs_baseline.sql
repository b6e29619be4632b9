-- Each configuration's mean run time against its experiment's baseline.
WITH runs AS (
    SELECT *, [measurement, tag_mode, tag_custom] AS experiment FROM run_points WHERE field_name = 'query_duration'
), baselines AS (
    SELECT experiment, avg(field_value) AS baseline_mean FROM runs WHERE tag_api = 'baseline' GROUP BY experiment
), contenders AS (
    SELECT experiment, measurement, tag_mode, tag_api, tag_format, tag_cache, tag_custom,
           count(*) AS runs, avg(field_value) AS mean
    FROM runs
    WHERE tag_api IS DISTINCT FROM 'baseline'
    GROUP BY ALL
)
SELECT c.* EXCLUDE (experiment),
       baseline_mean,
       baseline_mean / nullif(mean, 0) AS speedup,
       mean - min(mean) OVER (PARTITION BY c.experiment) <= 0.000001 AS fastest
FROM contenders c
LEFT JOIN baselines b ON c.experiment IS NOT DISTINCT FROM b.experiment
