-- Every stored tick.
SELECT id, seq, arrived_at, pair, trade_id, price, size, bid, ask, volume, rfq_volume, time FROM tick_store
