-- uses: unfilled_series
SELECT series AS room, ts, coalesce(value, avg(value) OVER (PARTITION BY series)) AS personentellers_aantal_personen
FROM unfilled_series WHERE bron = 'personentellers'
