-- uses: readings, cleaning_stages
SELECT bron, count(DISTINCT id) AS n_readings, count(id) FILTER (room IS NULL) AS n_unlinked, count(room) AS n_links,
       count(*) FILTER (NOT is_inside) AS n_outside_window,
       count(*) FILTER (is_inside AND NOT is_kept) AS n_before_anchor, count(*) FILTER (is_kept) AS n_kept
FROM (SELECT unnest(['klimaat', 'radiatoren', 'ventilatie', 'personentellers', 'ramen']) AS bron)
LEFT JOIN readings USING (bron) LEFT JOIN cleaning_stages USING (bron, id)
GROUP BY bron
