-- uses: bridge_matches
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site, bron ORDER BY lokaal_naam)::INT AS name_rank,
           count(*) OVER (PARTITION BY site, bron) AS n_names
    FROM (SELECT DISTINCT site, bron, lokaal_naam FROM bridge_matches)
)
SELECT site, bron, lokaal_naam, name_rank, CASE WHEN n_names = len(rooms) THEN rooms[name_rank] END AS room,
       contains(lower(lokaal_naam), lower(room)) AS is_contained
FROM ranked JOIN (SELECT site, list(naam ORDER BY naam) AS rooms FROM lokalen GROUP BY site) USING (site)
