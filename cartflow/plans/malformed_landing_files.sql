-- Landing files whose content is not a valid JSON array.
SELECT path, regexp_replace(regexp_replace(path, '^landing/', ''), '\.json$', '') AS batch_id, timezone('UTC', modified_at) AS modified_at, size_bytes
FROM landing_files
WHERE NOT coalesce((CASE WHEN json_valid(content) THEN json_type(content) END) = 'ARRAY', false)
