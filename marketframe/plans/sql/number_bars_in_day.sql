SELECT id, market_pair_id, CAST(timezone('UTC', open_time) AS DATE) AS day,
       CAST(row_number() OVER (PARTITION BY market_pair_id, CAST(timezone('UTC', open_time) AS DATE)
                               ORDER BY open_time, id) AS BIGINT) AS rn_asc,
       CAST(row_number() OVER (PARTITION BY market_pair_id, CAST(timezone('UTC', open_time) AS DATE)
                               ORDER BY open_time DESC, id) AS BIGINT) AS rn_desc
FROM ohlcv
