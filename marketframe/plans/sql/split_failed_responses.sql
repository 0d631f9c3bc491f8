WITH r AS (
    SELECT DISTINCT ON (response_id) * FROM kline_responses ORDER BY response_id
)
SELECT response_id, symbol, timeframe, page_no, status, fetched_at,
       CASE WHEN status <> 200 THEN 'status' ELSE 'body' END AS reason
FROM r
WHERE status <> 200
   OR NOT CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
   OR body IS NULL
