-- Each zone's monthly means beside those of a year earlier.
WITH months AS (
    SELECT zone_id, date_trunc('month', datetime_utc) AS month,
           avg(co2_intensity_direct) AS carbon_mean, avg(carbon_free_energy_percent) AS cfe_mean
    FROM readings
    GROUP BY ALL
)
SELECT this.zone_id, strftime(this.month, '%Y_%m') AS date, this.carbon_mean, this.cfe_mean,
       earlier.carbon_mean AS carbon_year_before,
       earlier.cfe_mean AS cfe_year_before,
       CASE WHEN earlier.carbon_mean >= 0.000001 THEN this.carbon_mean / earlier.carbon_mean END AS carbon_ratio
FROM months this
LEFT JOIN months earlier ON earlier.zone_id = this.zone_id AND earlier.month = this.month - INTERVAL 1 YEAR
