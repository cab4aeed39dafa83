-- uses: forecast_pairs, seasons
WITH placed AS (
    SELECT * FROM forecast_pairs JOIN seasons ON ts::DATE BETWEEN first_day AND last_day
), fitted AS (
    SELECT site, count(*) AS n_train,
           regr_intercept(actual, forecast) AS intercept, regr_slope(actual, forecast) AS slope
    FROM placed WHERE split = 'train' GROUP BY site HAVING count(DISTINCT forecast) > 1
)
SELECT site, n_train, count(actual) AS n_valid, intercept, slope, sqrt(avg((forecast - actual) ** 2)) AS rmse_before,
       sqrt(avg((intercept + slope * forecast - actual) ** 2)) AS rmse_after
FROM fitted LEFT JOIN (FROM placed WHERE split <> 'train') USING (site) GROUP BY site, n_train, intercept, slope
