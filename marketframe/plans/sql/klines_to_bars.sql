WITH r AS (
    SELECT DISTINCT ON (response_id) * FROM kline_responses ORDER BY response_id
),
good AS (
    SELECT r.*, from_json(body, '[["VARCHAR"]]') AS klines FROM r
    WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
),
k AS (
    SELECT response_id, symbol, timeframe, page_no, fetched_at, len(klines) AS page_size,
           unnest(klines) AS fields, generate_subscripts(klines, 1) - 1 AS position
    FROM good
),
d AS (
    SELECT response_id, position, symbol, timeframe,
           to_timestamp(0) + to_milliseconds(TRY_CAST(fields[1] AS BIGINT)) AS open_time,
           to_timestamp(0) + to_milliseconds(TRY_CAST(fields[7] AS BIGINT)) AS close_time,
           TRY_CAST(fields[2] AS DECIMAL(38, 20)) AS open_price,
           TRY_CAST(fields[3] AS DECIMAL(38, 20)) AS high_price,
           TRY_CAST(fields[4] AS DECIMAL(38, 20)) AS low_price,
           TRY_CAST(fields[5] AS DECIMAL(38, 20)) AS close_price,
           TRY_CAST(fields[8] AS DECIMAL(28, 8)) AS volume
    FROM k
)
SELECT d.response_id, CAST(d.position AS BIGINT) AS position, mp.id AS market_pair_id,
       'OHLCV' AS data_type, d.timeframe, d.open_price, d.high_price, d.low_price, d.close_price,
       d.volume, d.open_time, d.close_time
FROM d JOIN market_pairs mp ON mp.symbol = d.symbol
