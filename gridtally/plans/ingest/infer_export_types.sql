-- The narrowest type of each field of each hourly export.
WITH lines AS (
    SELECT * FROM export_lines WHERE line_no > 1 AND contains(file_name, 'hourly')
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){11}') THEN [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
    ] END AS f
    FROM lines
), fields AS (
    SELECT file_name, generate_subscripts(f, 1)::INTEGER AS field_no, unnest(f) AS text FROM split
)
SELECT file_name,
       field_no,
       CASE count(text)
           WHEN 0 THEN 'empty'
           WHEN count(*) FILTER (regexp_full_match(text, '-?\d+')) THEN 'integer'
           WHEN count(*) FILTER (regexp_full_match(text, '-?\d+(\.\d+)?')) THEN 'double'
           WHEN count(*) FILTER (strftime(try_strptime(text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = text)
               THEN 'timestamp'
           WHEN count(*) FILTER (lower(text) IN ('true', 'false')) THEN 'boolean'
           ELSE 'string'
       END AS inferred_type,
       count(*) - count(text) AS empty_values
FROM fields
GROUP BY file_name, field_no
