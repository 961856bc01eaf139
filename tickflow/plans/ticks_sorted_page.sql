-- First page of 50 stored ticks by time ascending (nulls last), ties by id.
SELECT row_number() OVER (ORDER BY time ASC NULLS LAST, id) AS position, *
FROM tick_store ORDER BY time ASC NULLS LAST, id LIMIT 50
