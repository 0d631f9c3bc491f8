WITH quote_bars AS (
    SELECT o.* FROM ohlcv o
    WHERE o.market_pair_id IN (
        SELECT mp.id FROM market_pairs mp
        JOIN cryptocurrencies q ON q.id = mp.quote_currency_id AND q.symbol = 'BTC')
)
SELECT b.id, b.market_pair_id, mp.symbol, b.open_time
FROM quote_bars b JOIN market_pairs mp ON mp.id = b.market_pair_id
WHERE b.timeframe = '1d' AND b.open_time = (SELECT max(open_time) FROM quote_bars)
