-- Correlation of hourly logarithmic price moves for every two pairs; a price holds until the next one.
WITH ticks AS (
  SELECT pair, arrived_at, arg_max(price, (seq, id)) AS price
  FROM tick_store WHERE pair IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY ALL
), marks AS (
  SELECT unnest(generate_series(time_bucket(INTERVAL 1 HOUR, min(arrived_at), TIMESTAMPTZ '1970-01-01 00:00:00+00'),
                                max(arrived_at), INTERVAL 1 HOUR)) AS mark
  FROM ticks
), wanted AS (
  SELECT pair, mark FROM marks CROSS JOIN (SELECT DISTINCT pair FROM ticks)
), prices AS (
  SELECT wanted.pair, wanted.mark, ticks.price
  FROM wanted ASOF JOIN ticks ON wanted.pair = ticks.pair AND wanted.mark >= ticks.arrived_at
), moves AS (
  SELECT pair, mark, ln(price) - ln(lag(price) OVER (PARTITION BY pair ORDER BY mark)) AS move
  FROM prices QUALIFY move IS NOT NULL
)
SELECT a.pair AS pair_a, b.pair AS pair_b, count(*) AS moves,
       CASE WHEN least(max(a.move) - min(a.move), max(b.move) - min(b.move)) > 1e-12 THEN corr(a.move, b.move) END AS correlation
FROM moves a JOIN moves b ON a.mark = b.mark AND a.pair < b.pair
GROUP BY ALL HAVING count(*) >= 2
