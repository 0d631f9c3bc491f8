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
)
SELECT response_id, CAST(position AS BIGINT) AS position,
       to_timestamp(TRY_CAST(fields[1] AS BIGINT) // 1000) AS open_time,
       TRY_CAST(fields[2] AS DOUBLE) AS open, TRY_CAST(fields[3] AS DOUBLE) AS high,
       TRY_CAST(fields[4] AS DOUBLE) AS low, TRY_CAST(fields[5] AS DOUBLE) AS close,
       TRY_CAST(fields[8] AS DOUBLE) AS volume
FROM k
