-- The yearly statistics of the export lines whose time and two metrics are well formed.
WITH lines AS (
    SELECT * FROM export_lines WHERE line_no > 1 AND contains(file_name, 'hourly')
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){11}') THEN [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
    ] END AS f
    FROM lines
)
SELECT left(f[1], 4) AS date,
       CASE f[2] WHEN 'Italy' THEN 'IT' WHEN 'Sweden' THEN 'SE' ELSE f[2] END AS country,
       avg(f[5]::DOUBLE) AS carbon_mean,
       min(f[5]::DOUBLE) AS carbon_min,
       max(f[5]::DOUBLE) AS carbon_max,
       avg(f[7]::DOUBLE) AS cfe_mean,
       min(f[7]::DOUBLE) AS cfe_min,
       max(f[7]::DOUBLE) AS cfe_max
FROM split
WHERE strftime(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f[1]
  AND regexp_full_match(f[5], '-?\d+(\.\d+)?') IS NOT FALSE
  AND regexp_full_match(f[7], '-?\d+(\.\d+)?') IS NOT FALSE
GROUP BY date, f[2]
