-- The state of a room is looked up anew at every moment at which one of its values begins or ends.
-- uses: device_rooms
WITH reports AS (
    SELECT room, bron, lower(raam_id) AS device, id, tijdstip, raamopen = 1 AS is_on
    FROM ramen JOIN device_rooms ON bron = 'ramen' AND device_id = raam_id WHERE raamopen IN (0, 1)
    UNION ALL SELECT room, bron, device_id, id, tijdstip, aantal_personen > 0
    FROM personentellers JOIN device_rooms ON bron = 'personentellers' AND device_id = personenteller_id
    WHERE isfinite(aantal_personen)
), holds AS MATERIALIZED (
    SELECT *, least(lead(tijdstip) OVER (PARTITION BY room, bron, device ORDER BY tijdstip, id),
                    tijdstip + INTERVAL 30 MINUTE) AS held_until
    FROM reports
), moments AS (
    SELECT *, lead(moment) OVER (PARTITION BY room ORDER BY moment) AS next_moment
    FROM (SELECT room, tijdstip AS moment FROM holds UNION SELECT room, held_until FROM holds)
), left_open AS (
    SELECT moments.room, moment, next_moment
    FROM moments JOIN holds ON holds.room = moments.room AND tijdstip <= moment AND moment < held_until
    GROUP BY ALL
    HAVING bool_or(is_on) FILTER (bron = 'ramen') AND NOT bool_or(is_on) FILTER (bron = 'personentellers')
), numbered AS (
    SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY room ORDER BY moment) AS spell_no FROM (
        SELECT *, moment IS DISTINCT FROM lag(next_moment) OVER (PARTITION BY room ORDER BY moment) AS is_first
        FROM left_open)
), spells AS (
    SELECT room, min(moment) AS spell_start, max(next_moment) AS open_until,
           greatest((SELECT max(tijdstip) FROM ramen), (SELECT max(tijdstip) FROM personentellers)) AS present
    FROM numbered GROUP BY room, spell_no
)
SELECT room, spell_start, least(open_until, present) AS spell_end, spell_start + INTERVAL 15 MINUTE AS alert_at,
       open_until >= present AS is_ongoing
FROM spells WHERE spell_end >= alert_at
