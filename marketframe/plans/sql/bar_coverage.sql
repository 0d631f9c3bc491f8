SELECT o.market_pair_id, mp.symbol, count(DISTINCT o.open_time) AS bar_count
FROM ohlcv o JOIN market_pairs mp ON mp.id = o.market_pair_id
WHERE o.open_time >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
GROUP BY o.market_pair_id, mp.symbol
