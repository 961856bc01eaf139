-- The state of each pair right after every typed record, from the record that registers the pair on.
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
), running AS (
  SELECT "partition", "offset", "timestamp", pair,
    last_value(price IGNORE NULLS) OVER w AS price, last_value(ask IGNORE NULLS) OVER w AS ask,
    last_value(bid IGNORE NULLS) OVER w AS bid, last_value(volume IGNORE NULLS) OVER w AS volume,
    last_value(size IGNORE NULLS) OVER w AS size,
    last_value(CASE WHEN complete THEN rfq_volume END IGNORE NULLS) OVER w AS rfq_volume,
    last_value(CASE WHEN complete THEN ask - bid END IGNORE NULLS) OVER w AS spread,
    bool_or(complete) OVER w AS registered
  FROM ranked
  WINDOW w AS (PARTITION BY pair ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT "partition", "offset", "timestamp", pair, price, ask, bid, volume, size, rfq_volume, spread
FROM running WHERE registered
