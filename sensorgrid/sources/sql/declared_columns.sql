-- The columns that each kind of export declares, read from the tables themselves.
WITH of_readings AS (
    SELECT table_name AS bron, ordinal_position AS place, column_name, data_type
    FROM information_schema.columns
    WHERE table_name IN ('klimaat', 'radiatoren', 'ventilatie', 'personentellers', 'ramen', 'weather')
), devices AS (
    SELECT * FROM of_readings WHERE place = 2 AND bron NOT IN ('ramen', 'weather')
)
SELECT *, column_name IN ('id', 'tijdstip') AS is_key FROM of_readings
UNION ALL SELECT 'lokalen_' || bron, 1, 'lokaal_naam', 'VARCHAR', true FROM devices
UNION ALL SELECT 'lokalen_' || bron, 2, column_name, data_type, true FROM devices
