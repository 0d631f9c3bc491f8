WITH quote_bars AS (
    SELECT o.* FROM ohlcv o
    WHERE o.market_pair_id IN (
        SELECT mp.id FROM market_pairs mp
        JOIN cryptocurrencies q ON q.id = mp.quote_currency_id AND q.symbol = 'BTC')
),
last AS (
    SELECT market_pair_id, max(open_time) AS last_open_time
    FROM quote_bars WHERE timeframe = '1d' GROUP BY market_pair_id
),
newest AS (SELECT max(open_time) AS newest FROM quote_bars WHERE timeframe = '1d')
SELECT l.market_pair_id, mp.symbol, l.last_open_time,
       CAST(floor((epoch_us(n.newest) - epoch_us(l.last_open_time)) / 86400000000) AS BIGINT) AS days_behind
FROM last l JOIN market_pairs mp ON mp.id = l.market_pair_id CROSS JOIN newest n
WHERE l.last_open_time < n.newest
