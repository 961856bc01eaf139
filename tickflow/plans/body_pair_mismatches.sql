-- Published ticks whose body named another pair than the polled one.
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
SELECT seq, requested_pair AS pair, body_pair FROM cls WHERE outcome = 'sent' AND body_pair IS NOT NULL AND body_pair IS DISTINCT FROM requested_pair
