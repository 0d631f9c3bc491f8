SELECT market_pair_id, recency, id, open_time, close_price
FROM (
    SELECT market_pair_id, id, open_time, close_price,
           CAST(row_number() OVER (PARTITION BY market_pair_id ORDER BY open_time DESC, id) AS BIGINT) AS recency
    FROM ohlcv WHERE timeframe = '1d'
)
WHERE recency <= 1000
