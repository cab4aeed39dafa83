-- The rows of all six sources, with their bucket and the delay after which they were stored.
SELECT *, time_bucket(INTERVAL 10 MINUTE, tijdstip) AS ts,
       epoch(tijdstip - timezone('Europe/Brussels', to_timestamp(
           CASE WHEN msg_timestamp BETWEEN 946684800 AND 4102444799 THEN msg_timestamp END))) AS delay
FROM (
    SELECT 'klimaat' AS bron, id, sensor_id AS device_id, tijdstip, msg_timestamp FROM klimaat
    UNION ALL SELECT 'radiatoren', id, radiator_id::VARCHAR, tijdstip, msg_timestamp FROM radiatoren
    UNION ALL SELECT 'ventilatie', id, ventilatie_id, tijdstip, msg_timestamp FROM ventilatie
    UNION ALL SELECT 'personentellers', id, personenteller_id, tijdstip, msg_timestamp FROM personentellers
    UNION ALL SELECT 'ramen', id, raam_id, tijdstip, msg_timestamp FROM ramen
    UNION ALL SELECT 'weather', id, site, tijdstip, msg_timestamp FROM weather
)
