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
    HAVING count(DISTINCT o.open_time) >= 1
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
      AND o.open_time >= timezone('UTC', CAST(p.as_of - 75 AS TIMESTAMP))
),
pos AS (
    SELECT *, row_number() OVER (PARTITION BY market_pair_id ORDER BY open_time DESC, close_price DESC) - 1 AS x,
           count(*) OVER (PARTITION BY market_pair_id) AS len
    FROM closes
),
fit AS (
    SELECT market_pair_id, symbol, count(*) AS n, count(*) FILTER (WHERE close_price <= 0) AS bad,
           regr_slope(CASE WHEN close_price > 0 THEN ln(CAST(close_price AS DOUBLE)) END, CAST(x AS DOUBLE)) AS slope,
           regr_r2(CASE WHEN close_price > 0 THEN ln(CAST(close_price AS DOUBLE)) END, CAST(x AS DOUBLE)) AS r2
    FROM pos WHERE x < len - 14
    GROUP BY market_pair_id, symbol
),
scored AS (
    SELECT market_pair_id, symbol, slope, r2, slope * r2 AS score FROM fit WHERE n >= 2 AND bad = 0
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY score, symbol, market_pair_id) AS rank, count(*) OVER () AS cnt
    FROM scored
)
SELECT CAST(rank AS BIGINT) AS rank, market_pair_id, symbol, round(score, 12) + 0.0 AS score,
       CASE WHEN rank <= 5 THEN 'top' WHEN rank > cnt - 5 THEN 'bottom' ELSE 'middle' END AS bucket
FROM ranked
