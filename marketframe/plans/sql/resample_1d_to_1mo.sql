WITH once AS (
    SELECT market_pair_id, open_time, arg_min(open_price, id) AS open_price, arg_min(high_price, id) AS high_price,
           arg_min(low_price, id) AS low_price, arg_min(close_price, id) AS close_price,
           arg_min(volume, id) AS volume
    FROM ohlcv WHERE timeframe = '1d'
    GROUP BY market_pair_id, open_time
),
b AS (
    SELECT market_pair_id, date_trunc('month', timezone('UTC', open_time)) AS bucket,
           arg_min(open_price, open_time) AS open_price, max(high_price) AS high_price,
           min(low_price) AS low_price, arg_max(close_price, open_time) AS close_price,
           CAST(sum(volume) AS DECIMAL(28, 8)) AS volume, count(*) AS bar_count
    FROM once GROUP BY market_pair_id, date_trunc('month', timezone('UTC', open_time))
)
SELECT b.market_pair_id, '1M' AS timeframe, timezone('UTC', b.bucket) AS open_time,
       timezone('UTC', b.bucket + INTERVAL 1 MONTH) - INTERVAL 1 MILLISECOND AS close_time,
       b.open_price, b.high_price, b.low_price, b.close_price, b.volume, CAST(b.bar_count AS BIGINT) AS bar_count
FROM b
