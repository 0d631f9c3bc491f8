WITH p AS (
    SELECT CAST(timezone('UTC', max(open_time)) AS DATE) AS as_of,
           timezone('UTC', CAST(CAST(timezone('UTC', max(open_time)) AS DATE) - 365 AS TIMESTAMP)) AS cov_lo
    FROM ohlcv WHERE timeframe = '1d'
),
cand AS (
    SELECT id AS market_pair_id, symbol FROM market_pairs
    WHERE symbol LIKE '%BTC'
      AND symbol NOT LIKE '%UP%' AND symbol NOT LIKE '%DOWN%'
      AND symbol NOT LIKE '%BULL%' AND symbol NOT LIKE '%BEAR%'
      AND symbol NOT LIKE '%BUSD%' AND symbol NOT LIKE '%USDC%'
),
cov AS (
    SELECT o.market_pair_id, count(DISTINCT o.open_time) AS bar_count
    FROM ohlcv o WHERE o.open_time >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
    GROUP BY o.market_pair_id
    HAVING count(DISTINCT o.open_time) >= 330
),
vol AS (
    SELECT market_pair_id, CAST(sum(volume) AS DOUBLE) / count(*) AS avg_daily_volume
    FROM ohlcv
    WHERE timeframe = '1d' AND open_time >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
    GROUP BY market_pair_id
),
uni AS (
    SELECT row_number() OVER (ORDER BY vol.avg_daily_volume DESC, cand.market_pair_id) AS volume_rank,
           cand.market_pair_id, cand.symbol, vol.avg_daily_volume, cov.bar_count
    FROM cand JOIN cov USING (market_pair_id) JOIN vol USING (market_pair_id)
    ORDER BY vol.avg_daily_volume DESC, cand.market_pair_id
    LIMIT 50
),
closes AS (
    SELECT o.market_pair_id, uni.symbol, o.open_time, o.close_price
    FROM ohlcv o JOIN uni USING (market_pair_id) CROSS JOIN p
    WHERE o.timeframe = '1d'
      AND o.open_time BETWEEN timezone('UTC', CAST(p.as_of - CAST(dayofweek(p.as_of) AS INTEGER) - 75 AS TIMESTAMP))
                        AND timezone('UTC', CAST(p.as_of - CAST(dayofweek(p.as_of) AS INTEGER) AS TIMESTAMP))
)
SELECT market_pair_id, symbol,
       list(struct_pack(open_time := open_time, close_price := close_price)
            ORDER BY open_time DESC, close_price DESC) AS series
FROM closes
GROUP BY market_pair_id, symbol
