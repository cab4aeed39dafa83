-- uses: forecast_pairs
SELECT site, lead_hours, count(*) AS n_entries, avg(forecast - actual) AS bias, avg(abs(forecast - actual)) AS mae,
       sqrt(avg((forecast - actual) ** 2)) AS rmse
FROM forecast_pairs GROUP BY ALL
