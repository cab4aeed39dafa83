-- Both bridges, with device ids as text.
SELECT bron, lokaal_naam, device_id FROM lokalen_sensoren
UNION ALL SELECT 'radiatoren', lokaal_naam, radiator_id::VARCHAR FROM lokalen_radiatoren
