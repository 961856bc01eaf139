-- Number of stored ticks.
SELECT count(*) AS ticks FROM tick_store
