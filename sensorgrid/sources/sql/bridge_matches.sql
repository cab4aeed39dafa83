-- Each bridge row with every listed room that its name contains.
-- uses: bridge_rows
SELECT bridge_rows.*, naam AS room, site FROM bridge_rows JOIN lokalen ON contains(lower(lokaal_naam), lower(naam))
