-- Typed measures parsed in the order price, ask, bid, volume, size, rfq_volume, stopping at the first failure.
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
)
SELECT "partition", "offset",
  CASE WHEN first_bad > 1 THEN m[1] END AS price, CASE WHEN first_bad > 2 THEN m[2] END AS ask,
  CASE WHEN first_bad > 3 THEN m[3] END AS bid, CASE WHEN first_bad > 4 THEN m[4] END AS volume,
  CASE WHEN first_bad > 5 THEN m[5] END AS size, CASE WHEN first_bad > 6 THEN m[6] END AS rfq_volume,
  CASE first_bad WHEN 1 THEN 'price' WHEN 2 THEN 'ask' WHEN 3 THEN 'bid' WHEN 4 THEN 'volume' WHEN 5 THEN 'size'
                 WHEN 6 THEN 'rfq_volume' END AS failed_at
FROM strict
