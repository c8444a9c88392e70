-- Inbox paths listed with more than one (size, modification time).
SELECT path, count(DISTINCT (size_bytes, modified_at)) AS versions,
       min(modified_at) AS first_modified_at, max(modified_at) AS last_modified_at,
       path IN (SELECT path FROM file_ledger WHERE status = 'SENT') AS sent
FROM source_files GROUP BY path HAVING count(DISTINCT (size_bytes, modified_at)) > 1
