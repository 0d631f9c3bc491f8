SELECT o.id, o.market_pair_id, mp.symbol, o.timeframe, o.open_time, o.close_price
FROM ohlcv o JOIN market_pairs mp ON mp.id = o.market_pair_id
