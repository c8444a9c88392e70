-- Per processing batch: distinct processed and failed paths, and ledger rows.
SELECT batch_id,
       count(DISTINCT path) FILTER (WHERE status = 'PROCESSED') AS processed_files,
       count(DISTINCT path) FILTER (WHERE status = 'ERROR') AS error_files,
       count(*) AS ledger_rows
FROM file_ledger WHERE status IN ('PROCESSED', 'ERROR') GROUP BY batch_id
