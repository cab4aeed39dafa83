WITH turns AS (
    SELECT id, lower(raam_id) AS contact, tijdstip, raamopen FROM ramen WHERE raam_id IS NOT NULL AND raamopen IN (0, 1)
    QUALIFY raamopen IS DISTINCT FROM lag(raamopen) OVER (PARTITION BY contact ORDER BY tijdstip, id)
)
SELECT id, contact AS raam_id, tijdstip, if(raamopen = 1, 'opened', 'closed') AS event_name,
       floor(epoch(tijdstip - lag(tijdstip) OVER (PARTITION BY contact ORDER BY tijdstip, id)))::BIGINT
           AS seconds_in_previous_state
FROM turns QUALIFY seconds_in_previous_state IS NOT NULL
