-- Processed and error ledger rows, repeats kept.
SELECT path, status FROM file_ledger WHERE status IN ('PROCESSED', 'ERROR')
