WITH p AS (
    SELECT timezone('UTC', CAST(CAST(timezone('UTC', max(open_time)) AS DATE) - 365 AS TIMESTAMP)) AS lo
    FROM ohlcv WHERE timeframe = '1d'
)
SELECT o.market_pair_id, mp.symbol, count(DISTINCT o.open_time) AS bar_count
FROM ohlcv o JOIN market_pairs mp ON mp.id = o.market_pair_id
WHERE o.open_time >= (SELECT lo FROM p)
GROUP BY o.market_pair_id, mp.symbol
HAVING count(DISTINCT o.open_time) >= 365
