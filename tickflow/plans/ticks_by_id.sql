-- Stored ticks named by find requests.
SELECT * FROM tick_store
WHERE id IN (SELECT tick_id FROM tick_requests WHERE lower(trim(action)) = 'find' AND tick_id IS NOT NULL)
