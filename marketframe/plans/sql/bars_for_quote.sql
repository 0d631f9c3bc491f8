SELECT o.id, o.market_pair_id, mp.symbol, b.symbol AS base_currency_symbol,
       q.symbol AS quote_currency_symbol, o.timeframe, o.open_time, o.close_price
FROM ohlcv o
JOIN market_pairs mp ON mp.id = o.market_pair_id
JOIN cryptocurrencies q ON q.id = mp.quote_currency_id AND q.symbol = 'BTC'
LEFT JOIN cryptocurrencies b ON b.id = mp.base_currency_id
