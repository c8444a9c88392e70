-- Objects both processed and in error, or processed more than once.
SELECT path, count(*) FILTER (WHERE status = 'PROCESSED') AS processed_rows,
       count(*) FILTER (WHERE status = 'ERROR') AS error_rows
FROM file_ledger WHERE status IN ('PROCESSED', 'ERROR') GROUP BY path
HAVING (processed_rows > 0 AND error_rows > 0) OR processed_rows > 1
