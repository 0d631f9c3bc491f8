WITH quote_bars AS (
    SELECT o.* FROM ohlcv o
    WHERE o.market_pair_id IN (
        SELECT mp.id FROM market_pairs mp
        JOIN cryptocurrencies q ON q.id = mp.quote_currency_id AND q.symbol = 'BTC')
),
last AS (
    SELECT market_pair_id, max(open_time) AS last_open_time
    FROM quote_bars WHERE timeframe = '1d' GROUP BY market_pair_id
)
SELECT l.market_pair_id, mp.symbol, '1d' AS timeframe, l.last_open_time,
       epoch_ms(l.last_open_time) + 86400000 AS next_start_ms
FROM last l JOIN market_pairs mp ON mp.id = l.market_pair_id
