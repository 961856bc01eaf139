-- Seqs stored more than once, and whether all copies carry the same entity values.
SELECT seq, count(*) AS copies, min(id) AS first_id, max(id) AS last_id,
       count(DISTINCT {'pair': pair, 'trade_id': trade_id, 'price': price, 'size': size, 'bid': bid, 'ask': ask,
                       'volume': volume, 'rfq_volume': rfq_volume, 'time': time}) = 1 AS identical
FROM tick_store GROUP BY seq HAVING count(*) > 1
