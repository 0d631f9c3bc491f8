SELECT o.id, o.market_pair_id, o.open_time, o.open_price, o.high_price, o.low_price, o.close_price, o.volume
FROM ohlcv o
WHERE o.timeframe = '1h'
  AND o.market_pair_id IN (SELECT id FROM market_pairs WHERE symbol = 'ETHBTC')
  AND o.open_time BETWEEN to_timestamp(0) + to_milliseconds(1672531200000)
                      AND to_timestamp(0) + to_milliseconds(1704067199999)
