-- Daily candles per pair from the first stored tick of each exchange trade.
WITH trades AS (
  SELECT DISTINCT ON (pair, trade_id) pair, trade_id, "time", price, size
  FROM tick_store
  WHERE pair IS NOT NULL AND trade_id IS NOT NULL AND "time" IS NOT NULL AND isfinite(price) AND isfinite(size)
  ORDER BY pair, trade_id, "time", seq, id
)
SELECT pair, time_bucket(INTERVAL 1 DAY, "time", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS start, count(*) AS trades,
       arg_min(price, ("time", trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, ("time", trade_id)) AS close, sum(size) AS traded
FROM trades GROUP BY ALL
