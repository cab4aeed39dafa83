WITH steps AS (
    SELECT radiator_id, tijdstip::DATE AS day_date, energieteller::DOUBLE - lag(energieteller) OVER in_order AS rise,
           lag(vermogen::DOUBLE) OVER in_order AS kilowatts, epoch(tijdstip - lag(tijdstip) OVER in_order) AS elapsed
    FROM radiatoren WHERE radiator_id IS NOT NULL AND isfinite(vermogen) AND isfinite(energieteller)
    WINDOW in_order AS (PARTITION BY radiator_id ORDER BY tijdstip, id)
)
SELECT radiator_id, day_date, count(*) AS n_steps, count(*) FILTER (rise < 0) AS n_resets,
       coalesce(sum(rise) FILTER (rise >= 0), 0) AS counter_kwh,
       coalesce(sum(kilowatts * elapsed / 3600) FILTER (rise >= 0), 0) AS power_kwh
FROM steps WHERE elapsed <= 1800 GROUP BY radiator_id, day_date
