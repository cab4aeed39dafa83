-- uses: climate_buckets
SELECT room, min(ts) AS episode_start, max(ts) + INTERVAL 10 MINUTE AS episode_end, max(co2) AS peak_co2,
       first(ts ORDER BY co2 DESC, ts) AS peak_ts, 10 * sum(aantal_personen) AS person_minutes
FROM (
    SELECT *, ts - to_minutes(10 * row_number() OVER (PARTITION BY room ORDER BY ts)) AS episode
    FROM climate_buckets WHERE co2 > 1000
)
GROUP BY room, episode
