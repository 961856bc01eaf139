-- Responses landed more than once.
SELECT seq, any_value(requested_pair) AS requested_pair, count(*) AS copies
FROM ticker_responses GROUP BY seq HAVING count(*) > 1
