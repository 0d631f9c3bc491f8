SELECT row_number() OVER (ORDER BY encode(p.symbol), b.open_time DESC, p.id, b.id) AS position,
       p.symbol, p.id AS market_pair_id, b.id, b.open_time, b.close_price
FROM ohlcv b JOIN market_pairs p ON p.id = b.market_pair_id
WHERE b.timeframe = '1d'
