WITH p AS (
    SELECT CAST(timezone('UTC', max(open_time)) AS DATE) AS as_of FROM ohlcv WHERE timeframe = '1d'
),
anchors AS (
    SELECT CAST(unnest(generate_series(CAST(last_anchor - 196 AS TIMESTAMP), CAST(last_anchor AS TIMESTAMP),
                                       INTERVAL 7 DAY)) AS DATE) AS anchor
    FROM (SELECT as_of - CAST(dayofweek(as_of) AS INTEGER) AS last_anchor FROM p)
),
cand AS (
    SELECT id AS market_pair_id, symbol FROM market_pairs
    WHERE symbol LIKE '%BTC'
      AND symbol NOT LIKE '%UP%' AND symbol NOT LIKE '%DOWN%'
      AND symbol NOT LIKE '%BULL%' AND symbol NOT LIKE '%BEAR%'
      AND symbol NOT LIKE '%BUSD%' AND symbol NOT LIKE '%USDC%'
),
cov AS (
    SELECT market_pair_id FROM ohlcv WHERE open_time >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
    GROUP BY market_pair_id HAVING count(DISTINCT open_time) >= 330
),
vol AS (
    SELECT market_pair_id, CAST(sum(volume) AS DOUBLE) / count(*) AS avg_daily_volume
    FROM ohlcv WHERE timeframe = '1d' AND open_time >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
    GROUP BY market_pair_id
),
uni AS (
    SELECT cand.market_pair_id, cand.symbol
    FROM cand JOIN cov USING (market_pair_id) JOIN vol USING (market_pair_id)
    ORDER BY vol.avg_daily_volume DESC, cand.market_pair_id
    LIMIT 50
),
closes AS (
    SELECT a.anchor, o.market_pair_id, uni.symbol, o.open_time, o.close_price
    FROM ohlcv o JOIN uni USING (market_pair_id)
    JOIN anchors a
      ON o.open_time BETWEEN timezone('UTC', CAST(a.anchor - 75 AS TIMESTAMP))
                         AND timezone('UTC', CAST(a.anchor AS TIMESTAMP))
    WHERE o.timeframe = '1d'
),
pos AS (
    SELECT *, row_number() OVER (PARTITION BY anchor, market_pair_id ORDER BY open_time DESC, close_price DESC) - 1 AS x,
           count(*) OVER (PARTITION BY anchor, market_pair_id) AS len
    FROM closes
),
fit AS (
    SELECT anchor, market_pair_id, symbol, count(*) AS n, count(*) FILTER (WHERE close_price <= 0) AS bad,
           regr_slope(CASE WHEN close_price > 0 THEN ln(CAST(close_price AS DOUBLE)) END, CAST(x AS DOUBLE)) AS slope,
           regr_r2(CASE WHEN close_price > 0 THEN ln(CAST(close_price AS DOUBLE)) END, CAST(x AS DOUBLE)) AS r2
    FROM pos WHERE x < len - 14
    GROUP BY anchor, market_pair_id, symbol
),
scored AS (
    SELECT anchor, market_pair_id, symbol, slope * r2 AS score FROM fit WHERE n >= 2 AND bad = 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY anchor ORDER BY score, symbol, market_pair_id) AS rank,
           count(*) OVER (PARTITION BY anchor) AS cnt
    FROM scored
)
SELECT anchor, CAST(rank AS BIGINT) AS rank, market_pair_id, symbol, round(score, 12) + 0.0 AS score,
       CASE WHEN rank <= 5 THEN 'top' WHEN rank > cnt - 5 THEN 'bottom' ELSE 'middle' END AS bucket
FROM ranked
