-- Landed objects with no PROCESSED or ERROR ledger row.
SELECT landed_name, source_path, landed_at FROM landed_objects o
WHERE NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.status IN ('PROCESSED', 'ERROR') AND l.path = o.landed_name)
