WITH vol AS (
    SELECT o.market_pair_id, mp.symbol, CAST(sum(o.volume) AS DOUBLE) / count(*) AS avg_daily_volume
    FROM ohlcv o JOIN market_pairs mp ON mp.id = o.market_pair_id
    WHERE o.timeframe = '1d' AND o.open_time >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
      AND mp.symbol NOT LIKE '%UP%' AND mp.symbol NOT LIKE '%DOWN%'
      AND mp.symbol NOT LIKE '%BULL%' AND mp.symbol NOT LIKE '%BEAR%'
    GROUP BY o.market_pair_id, mp.symbol
)
SELECT CAST(row_number() OVER (ORDER BY avg_daily_volume DESC, market_pair_id) AS BIGINT) AS rank,
       market_pair_id, symbol, avg_daily_volume
FROM vol
ORDER BY avg_daily_volume DESC, market_pair_id
LIMIT 50
