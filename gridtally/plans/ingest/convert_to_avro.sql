-- The valid lines of the Italian and Swedish datasets as typed readings.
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
)
SELECT dataset, f[1]::TIMESTAMP AS datetime_utc, f[2] AS country, f[3] AS zone_name, f[4] AS zone_id,
       f[5]::DOUBLE AS co2_intensity_direct, f[6]::DOUBLE AS co2_intensity_lifecycle,
       f[7]::DOUBLE AS carbon_free_energy_percent, f[8]::DOUBLE AS renewable_energy_percent,
       f[9] AS data_source, lower(f[10]) = 'true' AS data_estimated, f[11] AS data_estimation_method
FROM checked
WHERE reason IS NULL
