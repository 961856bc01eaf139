-- Landed responses whose requested pair is an item of watchlist 1, each seq once.
WITH items AS (
  SELECT DISTINCT regexp_replace(unnest(string_split(pairs_csv, ',')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pair
  FROM watch_settings WHERE setting_id = 1 AND pairs_csv IS NOT NULL
)
SELECT DISTINCT seq, arrived_at, requested_pair, status, body
FROM ticker_responses
WHERE requested_pair IN (SELECT pair FROM items WHERE pair <> '')
