-- Every stored user event, batch id from the batch directory.
SELECT regexp_replace(regexp_replace(batch_dir, '^gold/', ''), '_transformed$', '') AS batch_id, user_id, event_type, browser, device, session_id
FROM gold_user_events
