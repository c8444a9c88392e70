-- Latest listing of every inbox path.
SELECT path, arg_max(size_bytes, listed_at) AS size_bytes, arg_max(modified_at, listed_at) AS modified_at
    FROM source_files GROUP BY path
