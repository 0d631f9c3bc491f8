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
SELECT response_id, symbol, timeframe, page_no, fetched_at, CAST(position AS BIGINT) AS position,
       CAST(page_size AS BIGINT) AS page_size, fields
FROM k
