-- uses: room_values
WITH states AS (
    SELECT site, room, ts, avg(value) FILTER (measure_name = 'delta_t') > 2 AS is_heating,
           bool_or(value = 1) FILTER (measure_name = 'raamopen') AS is_open
    FROM room_values GROUP BY site, room, ts
), monthly AS (
    SELECT room, date_trunc('month', ts)::DATE AS month_start, site, count(*) AS n_known,
           count(*) FILTER (is_heating) AS n_heating, count(*) FILTER (is_heating AND is_open) AS n_wasted
    FROM states WHERE is_heating IS NOT NULL AND is_open IS NOT NULL GROUP BY room, month_start, site
)
SELECT *, rank() OVER (PARTITION BY site, month_start ORDER BY n_wasted DESC)::INT AS waste_rank FROM monthly
