-- The rooms to which each device's readings belong.
-- uses: bridge_matches
SELECT DISTINCT bron, device_id, room, site FROM bridge_matches WHERE bron NOT IN ('ramen', 'weather')
UNION ALL (
    SELECT 'ramen', raam_id, naam, site
    FROM (SELECT DISTINCT raam_id FROM ramen) JOIN lokalen ON contains(lower(raam_id), lower(naam))
    QUALIFY row_number() OVER (PARTITION BY raam_id ORDER BY length(naam) DESC, naam DESC) = 1
        AND 3 * length(raam_id) <= 7 * length(naam)
)
UNION ALL SELECT 'weather', site, naam, site FROM lokalen
