SELECT id, market_pair_id, timeframe, open_time, 'non_positive' AS problem FROM ohlcv
WHERE open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
UNION ALL
SELECT id, market_pair_id, timeframe, open_time, 'high_below' FROM ohlcv
WHERE high_price < open_price OR high_price < close_price OR high_price < low_price
UNION ALL
SELECT id, market_pair_id, timeframe, open_time, 'low_above' FROM ohlcv
WHERE low_price > open_price OR low_price > close_price
