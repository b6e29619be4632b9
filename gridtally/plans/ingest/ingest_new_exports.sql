-- Each hourly export with the run that loads it and its valid and invalid lines.
WITH lines AS (
    SELECT * FROM export_lines WHERE ends_with(file_name, '_hourly.csv')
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
)
SELECT file_name,
       CASE WHEN min(fetched_at) < TIMESTAMP '2025-03-01' THEN 1 ELSE 2 END AS load_run,
       count(*) FILTER (line_no > 1 AND reason IS NULL) AS loaded,
       count(*) FILTER (line_no > 1 AND reason IS NOT NULL) AS rejected
FROM checked
GROUP BY file_name
