-- uses: export_records
SELECT f.bron, f.exported_at::DATE AS export_date, count(DISTINCT export_id) AS n_files,
       count(line_no) FILTER (reason IS NULL) AS n_loaded, count(reason) AS n_rejected,
       count(DISTINCT TRY_CAST(cells['id'] AS BIGINT)) FILTER (reason IS NULL) AS n_ids,
       min(TRY_CAST(cells['tijdstip'] AS TIMESTAMP)) FILTER (reason IS NULL) AS first_ts,
       max(TRY_CAST(cells['tijdstip'] AS TIMESTAMP)) FILTER (reason IS NULL) AS last_ts
FROM csv_exports AS f LEFT JOIN export_records USING (export_id)
WHERE f.bron IN ('klimaat', 'radiatoren', 'ventilatie', 'personentellers', 'ramen', 'weather')
GROUP BY f.bron, export_date
