WITH pos AS (
    SELECT market_pair_id, close_price,
           row_number() OVER (PARTITION BY market_pair_id ORDER BY open_time, close_price) - 1 AS x
    FROM ohlcv
    WHERE timeframe = '1d'
      AND open_time >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
      AND open_time < TIMESTAMPTZ '2024-01-01 00:00:00+00'
),
fit AS (
    SELECT market_pair_id, count(*) AS n, count(*) FILTER (WHERE close_price <= 0) AS bad,
           regr_slope(CASE WHEN close_price > 0 THEN ln(CAST(close_price AS DOUBLE)) END, CAST(x AS DOUBLE)) AS slope,
           regr_intercept(CASE WHEN close_price > 0 THEN ln(CAST(close_price AS DOUBLE)) END, CAST(x AS DOUBLE)) AS intercept,
           regr_r2(CASE WHEN close_price > 0 THEN ln(CAST(close_price AS DOUBLE)) END, CAST(x AS DOUBLE)) AS r2
    FROM pos GROUP BY market_pair_id
)
SELECT market_pair_id, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND bad = 0 THEN round(slope, 12) + 0.0 END AS slope,
       CASE WHEN n >= 2 AND bad = 0 THEN round(intercept, 12) + 0.0 END AS intercept,
       CASE WHEN n >= 2 AND bad = 0 THEN round(r2, 12) + 0.0 END AS r2
FROM fit
