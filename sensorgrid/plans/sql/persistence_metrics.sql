-- uses: persistence_pairs
SELECT room, split, target_name, horizon, count(*) AS n_pairs, avg((actual - current_value) ** 2) AS mse,
       CASE WHEN min(actual) < max(actual) THEN 1 - mse / var_pop(actual) END AS r2, (r2 > 0.82) IS TRUE AS meets_goal
FROM persistence_pairs GROUP BY room, split, target_name, horizon
