-- The 30-second gauge series of the watched pairs of 2024-06-10 straight from the responses, as of each mark by arrival.
WITH items AS (
  SELECT DISTINCT regexp_replace(unnest(string_split(pairs_csv, ',')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pair
  FROM watch_settings WHERE setting_id = 1 AND pairs_csv IS NOT NULL
), resp AS (
  SELECT DISTINCT * FROM ticker_responses WHERE requested_pair IN (SELECT pair FROM items WHERE pair <> '')
), valid AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM resp
), obj AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS v FROM valid
), dec AS (
  SELECT *, v IS NOT NULL AND coalesce(coalesce(json_type(v, '$.pair'), 'NULL') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AND coalesce(json_type(v, '$.price'), 'NULL') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AND coalesce(json_type(v, '$.size'), 'NULL') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AND coalesce(json_type(v, '$.bid'), 'NULL') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AND coalesce(json_type(v, '$.ask'), 'NULL') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AND coalesce(json_type(v, '$.rfq_volume'), 'NULL') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AND coalesce(json_type(v, '$.volume'), 'NULL') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AND coalesce(json_type(v, '$.time'), 'NULL') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AND (coalesce(json_type(v, '$.trade_id'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL') OR (json_type(v, '$.trade_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.trade_id'), '[+-]?[0-9]+'))), false) AS decodable FROM obj
), cls AS (
  SELECT *,
    CASE WHEN status IS NULL OR status NOT BETWEEN 200 AND 299 THEN 'failed'
         WHEN body IS NULL OR regexp_full_match(body, '[ \t\n\x0B\f\r]*(null)?[ \t\n\x0B\f\r]*') THEN 'empty'
         WHEN decodable THEN 'sent' ELSE 'failed' END AS outcome,
    CASE WHEN decodable THEN CASE WHEN json_type(v, '$.pair') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract_string(v, '$.pair') END END AS body_pair,
    CASE WHEN decodable THEN CASE WHEN json_type(v, '$.trade_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(v, '$.trade_id') AS BIGINT)
                                  WHEN json_type(v, '$.trade_id') = 'VARCHAR' THEN TRY_CAST(json_extract_string(v, '$.trade_id') AS BIGINT) END END AS trade_id,
    CASE WHEN decodable THEN CASE WHEN json_type(v, '$.price') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract_string(v, '$.price') END END AS price,
    CASE WHEN decodable THEN CASE WHEN json_type(v, '$.size') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract_string(v, '$.size') END END AS size,
    CASE WHEN decodable THEN CASE WHEN json_type(v, '$.bid') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract_string(v, '$.bid') END END AS bid,
    CASE WHEN decodable THEN CASE WHEN json_type(v, '$.ask') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract_string(v, '$.ask') END END AS ask,
    CASE WHEN decodable THEN CASE WHEN json_type(v, '$.rfq_volume') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract_string(v, '$.rfq_volume') END END AS rfq_volume,
    CASE WHEN decodable THEN CASE WHEN json_type(v, '$.volume') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract_string(v, '$.volume') END END AS volume,
    CASE WHEN decodable THEN CASE WHEN json_type(v, '$.time') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract_string(v, '$.time') END END AS time
  FROM dec
)
, parsed AS (
  SELECT seq, arrived_at, requested_pair AS pair,
    CASE WHEN regexp_full_match(regexp_replace(price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(regexp_replace(price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) WHEN regexp_full_match(regexp_replace(price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?') AND length(regexp_extract(regexp_replace(price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3)) > 0 THEN (CASE WHEN regexp_extract(regexp_replace(price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 1) = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x' || regexp_extract(regexp_replace(price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3) AS BIGINT) AS DOUBLE) * pow(2.0, CAST(regexp_extract(regexp_replace(price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 4) AS INTEGER) - 4 * length(regexp_extract(regexp_replace(price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3))) END AS price, CASE WHEN regexp_full_match(regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) WHEN regexp_full_match(regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?') AND length(regexp_extract(regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3)) > 0 THEN (CASE WHEN regexp_extract(regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 1) = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x' || regexp_extract(regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3) AS BIGINT) AS DOUBLE) * pow(2.0, CAST(regexp_extract(regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 4) AS INTEGER) - 4 * length(regexp_extract(regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3))) END AS size, CASE WHEN regexp_full_match(regexp_replace(bid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(regexp_replace(bid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) WHEN regexp_full_match(regexp_replace(bid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?') AND length(regexp_extract(regexp_replace(bid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(bid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3)) > 0 THEN (CASE WHEN regexp_extract(regexp_replace(bid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 1) = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x' || regexp_extract(regexp_replace(bid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(bid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3) AS BIGINT) AS DOUBLE) * pow(2.0, CAST(regexp_extract(regexp_replace(bid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 4) AS INTEGER) - 4 * length(regexp_extract(regexp_replace(bid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3))) END AS bid,
    CASE WHEN regexp_full_match(regexp_replace(ask, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(regexp_replace(ask, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) WHEN regexp_full_match(regexp_replace(ask, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?') AND length(regexp_extract(regexp_replace(ask, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(ask, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3)) > 0 THEN (CASE WHEN regexp_extract(regexp_replace(ask, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 1) = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x' || regexp_extract(regexp_replace(ask, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(ask, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3) AS BIGINT) AS DOUBLE) * pow(2.0, CAST(regexp_extract(regexp_replace(ask, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 4) AS INTEGER) - 4 * length(regexp_extract(regexp_replace(ask, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3))) END AS ask, CASE WHEN regexp_full_match(regexp_replace(volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(regexp_replace(volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) WHEN regexp_full_match(regexp_replace(volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?') AND length(regexp_extract(regexp_replace(volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3)) > 0 THEN (CASE WHEN regexp_extract(regexp_replace(volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 1) = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x' || regexp_extract(regexp_replace(volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3) AS BIGINT) AS DOUBLE) * pow(2.0, CAST(regexp_extract(regexp_replace(volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 4) AS INTEGER) - 4 * length(regexp_extract(regexp_replace(volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3))) END AS volume, CASE WHEN regexp_full_match(regexp_replace(rfq_volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(regexp_replace(rfq_volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) WHEN regexp_full_match(regexp_replace(rfq_volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?') AND length(regexp_extract(regexp_replace(rfq_volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(rfq_volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3)) > 0 THEN (CASE WHEN regexp_extract(regexp_replace(rfq_volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 1) = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x' || regexp_extract(regexp_replace(rfq_volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(rfq_volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3) AS BIGINT) AS DOUBLE) * pow(2.0, CAST(regexp_extract(regexp_replace(rfq_volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 4) AS INTEGER) - 4 * length(regexp_extract(regexp_replace(rfq_volume, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3))) END AS rfq_volume,
    CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})') THEN date_trunc('millisecond', TRY_CAST(time AS TIMESTAMPTZ)) END AS t
  FROM cls WHERE outcome = 'sent'
), accepted AS (
  SELECT *, rfq_volume IS NOT NULL AS complete FROM parsed
  WHERE price IS NOT NULL AND size IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL AND volume IS NOT NULL AND t IS NOT NULL
)
, marks AS (
  SELECT range AS m FROM range(CAST(ceil(epoch(TIMESTAMPTZ '2024-06-10 00:00:00+00') / 30) AS BIGINT),
                               CAST(floor(epoch(TIMESTAMPTZ '2024-06-11 00:00:00+00') / 30) AS BIGINT) + 1)
), state AS (
  SELECT m, pair,
    arg_max(price, seq) AS price, arg_max(ask, seq) AS ask, arg_max(bid, seq) AS bid, arg_max(volume, seq) AS volume,
    arg_max(size, seq) AS size, arg_max(rfq_volume, seq) FILTER (WHERE complete) AS rfq_volume,
    arg_max(ask - bid, seq) FILTER (WHERE complete) AS spread
  FROM marks JOIN accepted ON epoch_us(arrived_at) <= m * 30000000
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
