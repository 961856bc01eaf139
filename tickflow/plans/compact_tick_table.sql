-- Of stored ticks that agree in all columns but the id, the one with the least id.
SELECT min(id) AS id, seq, arrived_at, pair, trade_id, price, size, bid, ask, volume, rfq_volume, "time"
FROM tick_store GROUP BY ALL
