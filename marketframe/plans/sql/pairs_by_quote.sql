SELECT mp.id, mp.symbol, b.symbol AS base_currency_symbol, q.symbol AS quote_currency_symbol
FROM market_pairs mp
JOIN cryptocurrencies q ON q.id = mp.quote_currency_id AND q.symbol = 'BTC'
LEFT JOIN cryptocurrencies b ON b.id = mp.base_currency_id
