-- The yearly carbon mean of rows against one that weighs zones equally and months by their days.
WITH known AS (
    SELECT country, zone_id, year(datetime_utc)::INTEGER AS year, last_day(datetime_utc) AS month_end,
           co2_intensity_direct AS carbon
    FROM readings
    WHERE co2_intensity_direct IS NOT NULL
), weighted AS (
    SELECT *, day(month_end)
        / count(DISTINCT zone_id) OVER (PARTITION BY country, month_end)
        / count(*) OVER (PARTITION BY country, month_end, zone_id) AS weight
    FROM known
)
SELECT country, year, count(DISTINCT month_end) AS months, avg(carbon) AS reported_mean,
       sum(carbon * weight) / sum(weight) AS balanced_mean, reported_mean - balanced_mean AS bias
FROM weighted
GROUP BY country, year
