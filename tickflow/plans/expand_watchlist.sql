-- Watchlist items as the poller splits them: trailing empty items dropped, items trimmed of code points up to U+0020.
WITH parts AS (
  SELECT setting_id, profile,
         CASE WHEN pairs_csv IS NULL OR regexp_full_match(pairs_csv, ',+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(pairs_csv, ',+$', ''), ',') END AS items
  FROM watch_settings
)
SELECT setting_id, profile, CAST(i - 1 AS INTEGER) AS pos,
       regexp_replace(items[i], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pair
FROM parts, range(1, len(items) + 1) r(i)
