SELECT id, market_pair_id, data_type, timeframe, open_price, high_price, low_price, close_price,
       volume, open_time, close_time, created_at
FROM ohlcv
