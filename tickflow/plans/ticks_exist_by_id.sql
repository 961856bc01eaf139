-- Whether each find request's tick id is stored.
SELECT r.request_id, r.tick_id,
       CASE WHEN r.tick_id IS NULL THEN NULL ELSE r.tick_id IN (SELECT id FROM tick_store) END AS found
FROM tick_requests r WHERE lower(trim(r.action)) = 'find'
