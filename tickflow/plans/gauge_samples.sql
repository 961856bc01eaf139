-- Every gauge of every registered pair at each 30-second mark of 2024-06-10, as of that mark.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp", decode(value) AS v
  FROM typed_tick_records
), obj AS (
  SELECT * FROM rec WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
), vals AS (
  SELECT "partition", "offset", "timestamp",
    CASE WHEN json_type(v, '$.pair') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract_string(v, '$.pair') END AS pair,
    list_transform(['price', 'ask', 'bid', 'volume', 'size', 'rfq_volume'], lambda f:
      CASE
        WHEN json_type(v, '$.' || f) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(v, '$.' || f) AS DOUBLE)
        WHEN json_type(v, '$.' || f) = 'VARCHAR' THEN
          CASE WHEN regexp_full_match(regexp_replace(json_extract_string(v, '$.' || f), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                 '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))')
               THEN TRY_CAST(regexp_replace(regexp_replace(json_extract_string(v, '$.' || f), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END
      END) AS m
  FROM obj
), strict AS (
  SELECT *, coalesce(list_position(list_transform(m, lambda x: x IS NULL), true), 7) AS first_bad FROM vals
), applied AS (
  SELECT pair, "timestamp", "partition", "offset", first_bad = 7 AS complete,
    CASE WHEN first_bad > 1 THEN m[1] END AS price, CASE WHEN first_bad > 2 THEN m[2] END AS ask,
    CASE WHEN first_bad > 3 THEN m[3] END AS bid, CASE WHEN first_bad > 4 THEN m[4] END AS volume,
    CASE WHEN first_bad > 5 THEN m[5] END AS size, CASE WHEN first_bad > 6 THEN m[6] END AS rfq_volume
  FROM strict WHERE pair IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS k FROM applied
), marks AS (
  SELECT range AS m FROM range(CAST(ceil(epoch(TIMESTAMPTZ '2024-06-10 00:00:00+00') / 30) AS BIGINT),
                               CAST(floor(epoch(TIMESTAMPTZ '2024-06-11 00:00:00+00') / 30) AS BIGINT) + 1)
), state AS (
  SELECT m, pair,
    arg_max(price, k) FILTER (WHERE price IS NOT NULL) AS price, arg_max(ask, k) FILTER (WHERE ask IS NOT NULL) AS ask,
    arg_max(bid, k) FILTER (WHERE bid IS NOT NULL) AS bid, arg_max(volume, k) FILTER (WHERE volume IS NOT NULL) AS volume,
    arg_max(size, k) FILTER (WHERE size IS NOT NULL) AS size,
    arg_max(rfq_volume, k) FILTER (WHERE complete) AS rfq_volume, arg_max(ask - bid, k) FILTER (WHERE complete) AS spread
  FROM marks JOIN ranked ON epoch_us("timestamp") <= m * 30000000
  GROUP BY m, pair HAVING bool_or(complete)
)
SELECT make_timestamptz(m * 30000000) AS sample_time, metric, pair, 'visualization-service' AS application, value FROM (
  SELECT m, 'crypto_price' AS metric, pair, price AS value FROM state UNION ALL
  SELECT m, 'crypto_ask', pair, ask FROM state UNION ALL
  SELECT m, 'crypto_bid', pair, bid FROM state UNION ALL
  SELECT m, 'crypto_volume', pair, volume FROM state UNION ALL
  SELECT m, 'crypto_spread', pair, spread FROM state UNION ALL
  SELECT m, 'crypto_size', pair, size FROM state UNION ALL
  SELECT m, 'crypto_rfq_volume', pair, rfq_volume FROM state)
