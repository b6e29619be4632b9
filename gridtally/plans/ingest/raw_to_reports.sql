-- The yearly statistics of both datasets and the monthly means of the Italian one.
WITH lines AS (
    SELECT 'italy' AS dataset, line_text FROM export_lines WHERE line_no > 1 AND file_name GLOB '*IT*hourly*'
    UNION ALL
    SELECT 'sweden', line_text FROM export_lines WHERE line_no > 1 AND file_name GLOB '*SE*hourly*'
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){11}') THEN [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
    ] END AS f
    FROM lines
), checked AS (
    SELECT *, CASE
        WHEN line_text = '' THEN 'blank'
        WHEN f IS NULL THEN 'field_count'
        WHEN (strftime(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f[1]) IS NOT TRUE THEN 'time'
        WHEN f[4] IS NULL THEN 'zone'
        WHEN list_contains([regexp_full_match(field, '-?\d+(\.\d+)?') FOR field IN f[5:8]], false) THEN 'number'
        WHEN lower(f[10]) NOT IN ('true', 'false') THEN 'flag'
    END AS reason
    FROM split
), valid AS (
    SELECT dataset, f[1]::TIMESTAMP AS time, f[2] AS name, f[5]::DOUBLE AS carbon, f[7]::DOUBLE AS cfe
    FROM checked
    WHERE reason IS NULL
)
SELECT 'yearly' AS report,
       strftime(time, '%Y') AS date,
       CASE name WHEN 'Italy' THEN 'IT' WHEN 'Sweden' THEN 'SE' ELSE name END AS country,
       avg(carbon) AS carbon_mean,
       min(carbon) AS carbon_min,
       max(carbon) AS carbon_max,
       avg(cfe) AS cfe_mean,
       min(cfe) AS cfe_min,
       max(cfe) AS cfe_max
FROM valid
GROUP BY date, name
UNION ALL
SELECT 'monthly', strftime(time, '%Y_%m') AS date, NULL, avg(carbon), NULL, NULL, avg(cfe), NULL, NULL
FROM valid
WHERE dataset = 'italy'
GROUP BY date
