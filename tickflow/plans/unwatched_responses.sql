-- Responses per requested pair that watchlist 1 does not admit.
WITH items AS (
  SELECT DISTINCT regexp_replace(unnest(string_split(pairs_csv, ',')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pair
  FROM watch_settings WHERE setting_id = 1 AND pairs_csv IS NOT NULL
)
SELECT requested_pair, count(DISTINCT seq) AS responses, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM ticker_responses
WHERE requested_pair IS NULL OR requested_pair NOT IN (SELECT pair FROM items WHERE pair <> '')
GROUP BY requested_pair
