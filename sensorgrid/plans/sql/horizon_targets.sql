-- uses: climate_buckets, seasons
WITH placed AS (
    SELECT * FROM climate_buckets JOIN seasons ON ts::DATE BETWEEN first_day AND last_day
), origins AS (
    SELECT *, ts + to_minutes(10 * horizon) AS target_ts
    FROM (SELECT room, ts, unnest(range(1, 13))::INT AS horizon, split FROM placed)
)
SELECT origins.*, temperatuur AS target_temperatuur, co2 AS target_co2
FROM origins LEFT JOIN placed ON placed.room = origins.room AND placed.split = origins.split AND placed.ts = target_ts
