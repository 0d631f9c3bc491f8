WITH quote_bars AS (
    SELECT o.* FROM ohlcv o
    WHERE o.market_pair_id IN (
        SELECT mp.id FROM market_pairs mp
        JOIN cryptocurrencies q ON q.id = mp.quote_currency_id AND q.symbol = 'BTC')
)
SELECT 'BTC' AS quote, max(open_time) AS latest_open_time FROM quote_bars
