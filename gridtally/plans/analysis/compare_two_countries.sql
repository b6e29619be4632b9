-- Italy and Sweden per month, over the hours that both report.
WITH italy AS (
    SELECT datetime_utc, avg(co2_intensity_direct) AS it
    FROM readings WHERE country = 'Italy' GROUP BY ALL HAVING it IS NOT NULL
), sweden AS (
    SELECT datetime_utc, avg(co2_intensity_direct) AS se
    FROM readings WHERE country = 'Sweden' GROUP BY ALL HAVING se IS NOT NULL
)
SELECT strftime(datetime_utc, '%Y_%m') AS date,
       count(it - se) AS shared_hours,
       count(it) - count(it - se) AS italy_only,
       count(se) - count(it - se) AS sweden_only,
       avg(it) FILTER (se IS NOT NULL) AS italy_mean,
       avg(se) FILTER (it IS NOT NULL) AS sweden_mean,
       max(abs(it - se)) AS max_gap
FROM italy
FULL JOIN sweden USING (datetime_utc)
GROUP BY date
