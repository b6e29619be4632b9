-- Readings and zones per publisher and year.
WITH listed AS (
    SELECT zone_id, year(datetime_utc)::INTEGER AS year, list_distinct([
        translate(trim(piece, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR piece IN string_split(coalesce(data_source, ''), ';') IF trim(piece, ' ') <> ''
    ]) AS sources
    FROM readings
), named AS (
    SELECT *, unnest(CASE WHEN len(sources) = 0 THEN [NULL] ELSE sources END) AS source FROM listed
)
SELECT source, year,
       count(*) AS row_count,
       count(DISTINCT zone_id) AS zones,
       count(*) FILTER (len(sources) <= 1) AS sole_rows
FROM named
GROUP BY ALL
