WITH daily AS (
    SELECT o.id, o.open_time, o.close_price, CAST(o.volume AS DOUBLE) AS volume, b.symbol AS base, q.symbol AS quote
    FROM ohlcv o JOIN market_pairs p ON p.id = o.market_pair_id
    JOIN cryptocurrencies b ON b.id = p.base_currency_id JOIN cryptocurrencies q ON q.id = p.quote_currency_id
    WHERE o.timeframe = '1d'
    QUALIFY row_number() OVER (PARTITION BY p.exchange_id, p.symbol, o.open_time ORDER BY o.id) = 1
),
direct AS (
    SELECT base AS asset, open_time, arg_min(CAST(close_price AS DOUBLE), id) AS price
    FROM daily WHERE quote = 'BTC' AND close_price > 0 GROUP BY ALL
),
inverse AS (
    SELECT quote AS asset, open_time, arg_min(CAST(close_price AS DOUBLE), id) AS price
    FROM daily WHERE base = 'BTC' AND close_price > 0 GROUP BY ALL
),
priced AS (
    SELECT t.base, CAST(timezone('UTC', t.open_time) AS DATE) AS day,
           t.volume * CASE WHEN t.quote = 'BTC' THEN 1.0 ELSE coalesce(d.price, 1 / i.price) END AS worth
    FROM daily t ASOF LEFT JOIN direct d ON d.asset = t.quote AND d.open_time <= t.open_time
    ASOF LEFT JOIN inverse i ON i.asset = t.quote AND i.open_time <= t.open_time
    WHERE t.open_time >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
),
days AS (
    SELECT base, day, sum(worth) AS total, count(*) - count(worth) AS unpriced FROM priced GROUP BY ALL
),
assets AS (
    SELECT base AS asset, avg(total) AS avg_btc_volume, count(total) AS priced_days, CAST(sum(unpriced) AS BIGINT) AS unpriced_bars
    FROM days GROUP BY ALL
)
SELECT CASE WHEN avg_btc_volume IS NOT NULL THEN row_number() OVER (ORDER BY avg_btc_volume DESC NULLS LAST, encode(asset)) END AS rank,
       asset, avg_btc_volume, priced_days, unpriced_bars
FROM assets
