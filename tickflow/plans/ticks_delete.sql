-- Stored ticks that no delete request names.
SELECT * FROM tick_store
WHERE id NOT IN (SELECT tick_id FROM tick_requests WHERE lower(trim(action)) = 'delete' AND tick_id IS NOT NULL)
