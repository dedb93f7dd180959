-- The most recently modified landing file; ties go to the greatest path.
SELECT path, regexp_replace(regexp_replace(path, '^landing/', ''), '\.json$', '') AS batch_id, timezone('UTC', modified_at) AS modified_at
FROM landing_files
ORDER BY modified_at DESC, path DESC
LIMIT 1
