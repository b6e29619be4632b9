-- The lines of the Italian and Swedish datasets and how often each occurs.
WITH lines AS (
    SELECT 'italy' AS dataset, line_text FROM export_lines WHERE line_no > 1 AND file_name GLOB '*IT*hourly*'
    UNION ALL
    SELECT 'sweden', line_text FROM export_lines WHERE line_no > 1 AND file_name GLOB '*SE*hourly*'
)
SELECT dataset, line_text, count(*) AS copies FROM lines GROUP BY ALL
