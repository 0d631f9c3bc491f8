WITH p AS (
    SELECT CAST(timezone('UTC', max(open_time)) AS DATE) AS as_of FROM ohlcv WHERE timeframe = '1d'
),
closes AS (
    SELECT o.market_pair_id, mp.symbol, o.open_time, o.close_price
    FROM ohlcv o JOIN market_pairs mp ON mp.id = o.market_pair_id CROSS JOIN p
    WHERE o.timeframe = '1d'
      AND o.open_time BETWEEN timezone('UTC', CAST(p.as_of - CAST(dayofweek(p.as_of) AS INTEGER) - 75 AS TIMESTAMP))
                          AND timezone('UTC', CAST(p.as_of - CAST(dayofweek(p.as_of) AS INTEGER) AS TIMESTAMP))
),
pos AS (
    SELECT *, row_number() OVER (PARTITION BY market_pair_id ORDER BY open_time DESC, close_price DESC) - 1 AS x,
           count(*) OVER (PARTITION BY market_pair_id) AS len
    FROM closes
),
fit AS (
    SELECT market_pair_id, symbol,
           count(*) FILTER (WHERE x < len - 14) AS n,
           count(*) FILTER (WHERE x < len - 14 AND close_price <= 0) AS bad,
           regr_slope(CASE WHEN x < len - 14 AND close_price > 0 THEN ln(CAST(close_price AS DOUBLE)) END,
                      CASE WHEN x < len - 14 THEN CAST(x AS DOUBLE) END) AS slope,
           regr_r2(CASE WHEN x < len - 14 AND close_price > 0 THEN ln(CAST(close_price AS DOUBLE)) END,
                   CASE WHEN x < len - 14 THEN CAST(x AS DOUBLE) END) AS r2
    FROM pos
    GROUP BY market_pair_id, symbol
)
SELECT market_pair_id, symbol, CAST(n AS BIGINT) AS n_points,
       CASE WHEN n >= 2 AND bad = 0 THEN round(slope, 12) + 0.0 END AS slope,
       CASE WHEN n >= 2 AND bad = 0 THEN round(r2, 12) + 0.0 END AS r2,
       CASE WHEN n >= 2 AND bad = 0 THEN round(slope * r2, 12) + 0.0 END AS score
FROM fit
