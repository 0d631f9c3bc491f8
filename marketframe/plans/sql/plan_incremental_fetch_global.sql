WITH quote_bars AS (
    SELECT o.* FROM ohlcv o
    WHERE o.market_pair_id IN (
        SELECT mp.id FROM market_pairs mp
        JOIN cryptocurrencies q ON q.id = mp.quote_currency_id AND q.symbol = 'BTC')
),
latest AS (SELECT max(open_time) AS latest FROM quote_bars),
level AS (
    SELECT DISTINCT b.market_pair_id, b.open_time AS last_open_time
    FROM quote_bars b CROSS JOIN latest
    WHERE b.timeframe = '1d' AND b.open_time = latest.latest
)
SELECT l.market_pair_id, mp.symbol, '1d' AS timeframe, l.last_open_time,
       epoch_ms(l.last_open_time) + 86400000 AS next_start_ms
FROM level l JOIN market_pairs mp ON mp.id = l.market_pair_id
