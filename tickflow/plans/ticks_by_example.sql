-- Stored ticks whose pair is the most frequent stored pair (measures ignored).
WITH top AS (
  SELECT pair FROM tick_store WHERE pair IS NOT NULL GROUP BY pair ORDER BY count(*) DESC, pair LIMIT 1
)
SELECT * FROM tick_store WHERE pair = (SELECT pair FROM top)
