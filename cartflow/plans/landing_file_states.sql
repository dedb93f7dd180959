-- Landing files per state: malformed (not a valid JSON array), empty ([]) or ok.
SELECT state, COUNT(*) AS files
FROM (
    SELECT CASE
        WHEN NOT coalesce((CASE WHEN json_valid(content) THEN json_type(content) END) = 'ARRAY', false) THEN 'malformed'
        WHEN json_array_length(content) = 0 THEN 'empty'
        ELSE 'ok'
    END AS state
    FROM landing_files
)
GROUP BY state
