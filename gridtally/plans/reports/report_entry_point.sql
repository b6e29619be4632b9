-- The twelve result folders with their headers and numbers of rows.
WITH variants AS (
    SELECT unnest(['rdd-csv-n', 'df-parquet-1']) AS variant,
           (SELECT count(DISTINCT (nullif(country, ''), year(datetime_utc))) FROM readings) AS country_years,
           (SELECT count(DISTINCT date_trunc('month', datetime_utc)) FROM readings WHERE country = 'Italy') AS months
), monthly_tables AS (
    SELECT *, unnest([
        'by_date', 'by_carbon_intensity_top', 'by_carbon_intensity_bottom', 'by_cfe_top', 'by_cfe_bottom'
    ]) AS name
    FROM variants
)
SELECT 'results/query_1/' || variant AS folder,
       'date,country,carbon-mean,carbon-min,carbon-max,cfe-mean,cfe-min,cfe-max' AS header,
       country_years AS row_count
FROM variants
UNION ALL
SELECT 'results/query_2/' || variant || '/' || name,
       'date,carbon-intensity,cfe',
       CASE name WHEN 'by_date' THEN months ELSE least(months, 5) END
FROM monthly_tables
