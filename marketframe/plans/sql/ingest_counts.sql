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
per_response AS (
    SELECT symbol, timeframe, count(*) AS responses, sum(greatest(len(klines) - 1, 0)) AS klines
    FROM good GROUP BY symbol, timeframe
),
bars AS (
    SELECT symbol, timeframe, count(DISTINCT TRY_CAST(fields[1] AS BIGINT)) AS bars
    FROM k WHERE position < page_size - 1 GROUP BY symbol, timeframe
)
SELECT p.symbol, p.timeframe, CAST(p.responses AS BIGINT) AS responses,
       CAST(p.klines AS BIGINT) AS klines, CAST(coalesce(b.bars, 0) AS BIGINT) AS bars
FROM per_response p LEFT JOIN bars b USING (symbol, timeframe)
