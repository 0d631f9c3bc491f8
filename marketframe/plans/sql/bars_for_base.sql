SELECT o.id, o.market_pair_id, mp.symbol AS pair_symbol, mp.exchange_id AS pair_exchange_id,
       c.symbol AS base_symbol, c.name AS base_name, o.timeframe, o.open_time, o.open_price,
       o.high_price, o.low_price, o.close_price, o.volume
FROM ohlcv o
JOIN market_pairs mp ON mp.id = o.market_pair_id
JOIN cryptocurrencies c ON c.id = mp.base_currency_id AND c.symbol = 'ETH'
