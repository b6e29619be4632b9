-- The state of every expected zone and year file.
WITH files AS (
    SELECT file_name, count(*) - 1 AS data_lines FROM export_lines GROUP BY file_name
), expected AS (
    SELECT DISTINCT split_part(file_name, '_', 1) AS zone_id, unnest([2021, 2022, 2023, 2024]) AS year
    FROM files
    WHERE strpos(file_name, '_') > 1
)
SELECT zone_id, year, data_lines,
       CASE WHEN data_lines IS NULL THEN 'missing'
            WHEN data_lines = 0 THEN 'empty'
            WHEN data_lines < 24 * dayofyear(make_date(year, 12, 31)) THEN 'short'
            ELSE 'full'
       END AS status
FROM expected
LEFT JOIN files ON file_name = zone_id || '_' || year || '_hourly.csv'
