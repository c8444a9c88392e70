-- Latest outcome per object; ERROR, then the larger batch, win ties.
SELECT path, status, batch_id, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY recorded_at DESC, (status = 'ERROR') DESC, batch_id DESC) AS rn
    FROM file_ledger WHERE status IN ('PROCESSED', 'ERROR')
) WHERE rn = 1
