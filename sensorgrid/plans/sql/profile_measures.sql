-- uses: measure_values
SELECT bron, measure_name, date_trunc('month', tijdstip)::DATE AS month_start, count(*) AS n_rows,
       count(*) FILTER (raw IS NULL) AS n_null, count(*) FILTER (NOT isfinite(raw)) AS n_not_finite,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS stddev_value
FROM measure_values WHERE measure_name NOT IN ('raamopen', 'precipitation') GROUP BY bron, measure_name, month_start
