-- Accepted inbox files.
WITH manifest AS (SELECT path, arg_max(size_bytes, listed_at) AS size_bytes, arg_max(modified_at, listed_at) AS modified_at
    FROM source_files GROUP BY path)
SELECT path, size_bytes FROM manifest
    WHERE (suffix(path, '.csv') OR suffix(path, '.csv.part') OR suffix(path, '.parquet'))
      AND size_bytes > 0
      AND NOT starts_with(string_split(path, '/')[-1], '_')
      AND NOT starts_with(string_split(path, '/')[-1], '.')
