-- The hours that the valid downloaded lines add, lack or change against the readings, per zone and year.
WITH lines AS (
    SELECT * FROM export_lines WHERE line_no > 1 AND contains(file_name, 'hourly')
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
), downloaded AS (
    SELECT f[4] AS zone_id, f[1]::TIMESTAMP AS datetime_utc, avg(f[5]::DOUBLE) AS fresh
    FROM checked
    WHERE reason IS NULL AND f[5] IS NOT NULL
    GROUP BY ALL
), held AS (
    SELECT zone_id, datetime_utc, avg(co2_intensity_direct) AS earlier
    FROM readings
    WHERE co2_intensity_direct IS NOT NULL
    GROUP BY ALL
)
SELECT zone_id, year(datetime_utc)::INTEGER AS year,
       count(*) FILTER (earlier IS NULL) AS added_hours,
       count(*) FILTER (fresh IS NULL) AS lacking_hours,
       count(*) FILTER (abs(fresh - earlier) > 0.000001) AS changed_hours,
       count(*) FILTER (abs(fresh - earlier) <= 0.000001) AS equal_hours,
       max(abs(fresh - earlier)) AS largest_change
FROM downloaded
FULL JOIN held USING (zone_id, datetime_utc)
GROUP BY ALL
HAVING count(fresh) > 0
