-- Per pair, least, greatest and mean delay from exchange time to record time in milliseconds.
-- Raw records are decoded as JSON objects; measures follow Java's floating-point literal rules.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", "timestamp", CASE WHEN value IS NOT NULL THEN decode(value) END AS v
  FROM raw_tick_records
), valid AS (
  SELECT "partition", "offset", "timestamp", CASE WHEN json_valid(v) THEN v END AS j FROM rec
), obj AS (
  SELECT "partition", "offset", "timestamp", CASE WHEN json_type(j) = 'OBJECT' THEN j END AS v FROM valid
), obj2 AS (
  SELECT *, v IS NOT NULL AS is_obj FROM obj
), dec AS (
  SELECT "partition", "offset", "timestamp", v, is_obj AND coalesce(coalesce(json_type(v, '$.pair'), 'NULL') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AND coalesce(json_type(v, '$.price'), 'NULL') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AND coalesce(json_type(v, '$.size'), 'NULL') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AND coalesce(json_type(v, '$.bid'), 'NULL') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AND coalesce(json_type(v, '$.ask'), 'NULL') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AND coalesce(json_type(v, '$.rfq_volume'), 'NULL') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AND coalesce(json_type(v, '$.volume'), 'NULL') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AND coalesce(json_type(v, '$.time'), 'NULL') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AND (coalesce(json_type(v, '$.trade_id'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL') OR (json_type(v, '$.trade_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.trade_id'), '[+-]?[0-9]+'))), false) AS decoded FROM obj2
), vals AS (
  SELECT "partition", "offset", "timestamp", decoded,
    CASE WHEN decoded AND json_type(v, '$.pair') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract_string(v, '$.pair') END AS pair,
    CASE WHEN decoded THEN CASE WHEN json_type(v, '$.trade_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(v, '$.trade_id') AS BIGINT)
                                WHEN json_type(v, '$.trade_id') = 'VARCHAR' THEN TRY_CAST(json_extract_string(v, '$.trade_id') AS BIGINT) END END AS trade_id,
    CASE WHEN decoded AND json_type(v, '$.time') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract_string(v, '$.time') END AS time_text,
    CASE WHEN decoded THEN json_type(v, '$.time') END AS time_type,
    CASE WHEN decoded THEN CASE WHEN json_type(v, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(v, '$.price') AS DOUBLE) WHEN json_type(v, '$.price') = 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(json_extract_string(v, '$.price'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(regexp_replace(json_extract_string(v, '$.price'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) WHEN regexp_full_match(regexp_replace(json_extract_string(v, '$.price'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?') AND length(regexp_extract(regexp_replace(json_extract_string(v, '$.price'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(json_extract_string(v, '$.price'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3)) > 0 THEN (CASE WHEN regexp_extract(regexp_replace(json_extract_string(v, '$.price'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 1) = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x' || regexp_extract(regexp_replace(json_extract_string(v, '$.price'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(json_extract_string(v, '$.price'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3) AS BIGINT) AS DOUBLE) * pow(2.0, CAST(regexp_extract(regexp_replace(json_extract_string(v, '$.price'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 4) AS INTEGER) - 4 * length(regexp_extract(regexp_replace(json_extract_string(v, '$.price'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3))) END END END AS price,
    CASE WHEN decoded THEN CASE WHEN json_type(v, '$.size') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(v, '$.size') AS DOUBLE) WHEN json_type(v, '$.size') = 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(json_extract_string(v, '$.size'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(regexp_replace(json_extract_string(v, '$.size'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) WHEN regexp_full_match(regexp_replace(json_extract_string(v, '$.size'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?') AND length(regexp_extract(regexp_replace(json_extract_string(v, '$.size'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(json_extract_string(v, '$.size'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3)) > 0 THEN (CASE WHEN regexp_extract(regexp_replace(json_extract_string(v, '$.size'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 1) = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x' || regexp_extract(regexp_replace(json_extract_string(v, '$.size'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(json_extract_string(v, '$.size'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3) AS BIGINT) AS DOUBLE) * pow(2.0, CAST(regexp_extract(regexp_replace(json_extract_string(v, '$.size'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 4) AS INTEGER) - 4 * length(regexp_extract(regexp_replace(json_extract_string(v, '$.size'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3))) END END END AS size,
    CASE WHEN decoded THEN CASE WHEN json_type(v, '$.bid') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(v, '$.bid') AS DOUBLE) WHEN json_type(v, '$.bid') = 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(json_extract_string(v, '$.bid'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(regexp_replace(json_extract_string(v, '$.bid'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) WHEN regexp_full_match(regexp_replace(json_extract_string(v, '$.bid'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?') AND length(regexp_extract(regexp_replace(json_extract_string(v, '$.bid'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(json_extract_string(v, '$.bid'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3)) > 0 THEN (CASE WHEN regexp_extract(regexp_replace(json_extract_string(v, '$.bid'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 1) = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x' || regexp_extract(regexp_replace(json_extract_string(v, '$.bid'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(json_extract_string(v, '$.bid'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3) AS BIGINT) AS DOUBLE) * pow(2.0, CAST(regexp_extract(regexp_replace(json_extract_string(v, '$.bid'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 4) AS INTEGER) - 4 * length(regexp_extract(regexp_replace(json_extract_string(v, '$.bid'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3))) END END END AS bid,
    CASE WHEN decoded THEN CASE WHEN json_type(v, '$.ask') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(v, '$.ask') AS DOUBLE) WHEN json_type(v, '$.ask') = 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(json_extract_string(v, '$.ask'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(regexp_replace(json_extract_string(v, '$.ask'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) WHEN regexp_full_match(regexp_replace(json_extract_string(v, '$.ask'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?') AND length(regexp_extract(regexp_replace(json_extract_string(v, '$.ask'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(json_extract_string(v, '$.ask'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3)) > 0 THEN (CASE WHEN regexp_extract(regexp_replace(json_extract_string(v, '$.ask'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 1) = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x' || regexp_extract(regexp_replace(json_extract_string(v, '$.ask'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(json_extract_string(v, '$.ask'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3) AS BIGINT) AS DOUBLE) * pow(2.0, CAST(regexp_extract(regexp_replace(json_extract_string(v, '$.ask'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 4) AS INTEGER) - 4 * length(regexp_extract(regexp_replace(json_extract_string(v, '$.ask'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3))) END END END AS ask,
    CASE WHEN decoded THEN CASE WHEN json_type(v, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(v, '$.volume') AS DOUBLE) WHEN json_type(v, '$.volume') = 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(json_extract_string(v, '$.volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(regexp_replace(json_extract_string(v, '$.volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) WHEN regexp_full_match(regexp_replace(json_extract_string(v, '$.volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?') AND length(regexp_extract(regexp_replace(json_extract_string(v, '$.volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(json_extract_string(v, '$.volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3)) > 0 THEN (CASE WHEN regexp_extract(regexp_replace(json_extract_string(v, '$.volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 1) = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x' || regexp_extract(regexp_replace(json_extract_string(v, '$.volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(json_extract_string(v, '$.volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3) AS BIGINT) AS DOUBLE) * pow(2.0, CAST(regexp_extract(regexp_replace(json_extract_string(v, '$.volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 4) AS INTEGER) - 4 * length(regexp_extract(regexp_replace(json_extract_string(v, '$.volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3))) END END END AS volume,
    CASE WHEN decoded THEN CASE WHEN json_type(v, '$.rfq_volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(v, '$.rfq_volume') AS DOUBLE) WHEN json_type(v, '$.rfq_volume') = 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(json_extract_string(v, '$.rfq_volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(regexp_replace(json_extract_string(v, '$.rfq_volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) WHEN regexp_full_match(regexp_replace(json_extract_string(v, '$.rfq_volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?') AND length(regexp_extract(regexp_replace(json_extract_string(v, '$.rfq_volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(json_extract_string(v, '$.rfq_volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3)) > 0 THEN (CASE WHEN regexp_extract(regexp_replace(json_extract_string(v, '$.rfq_volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 1) = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x' || regexp_extract(regexp_replace(json_extract_string(v, '$.rfq_volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 2) || regexp_extract(regexp_replace(json_extract_string(v, '$.rfq_volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3) AS BIGINT) AS DOUBLE) * pow(2.0, CAST(regexp_extract(regexp_replace(json_extract_string(v, '$.rfq_volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 4) AS INTEGER) - 4 * length(regexp_extract(regexp_replace(json_extract_string(v, '$.rfq_volume'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?', 3))) END END END AS rfq_volume
  FROM dec
), parsed AS (
  SELECT *, CASE WHEN decoded AND time_type = 'VARCHAR' AND regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
                 THEN date_trunc('millisecond', TRY_CAST(time_text AS TIMESTAMPTZ)) END AS time
  FROM vals
), checked AS (
  SELECT *, CASE WHEN NOT decoded THEN 'decode' WHEN size IS NULL THEN 'size' WHEN ask IS NULL THEN 'ask'
                 WHEN bid IS NULL THEN 'bid' WHEN volume IS NULL THEN 'volume' WHEN time IS NULL THEN 'time'
                 WHEN price IS NULL THEN 'price' END AS reason
  FROM parsed
), accepted AS (
  SELECT * FROM checked WHERE reason IS NULL
)
SELECT pair, count(*) AS ticks, min(d) AS min_delay_ms, max(d) AS max_delay_ms, avg(d) AS mean_delay_ms FROM (SELECT pair, epoch_ms("timestamp") - epoch_ms(time) AS d FROM accepted WHERE pair IS NOT NULL) GROUP BY pair
