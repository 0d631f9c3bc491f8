WITH steps(timeframe, step) AS (
    VALUES ('1m', INTERVAL 1 MINUTE), ('5m', INTERVAL 5 MINUTE), ('15m', INTERVAL 15 MINUTE), ('30m', INTERVAL 30 MINUTE),
           ('1h', INTERVAL 1 HOUR), ('4h', INTERVAL 4 HOUR), ('12h', INTERVAL 12 HOUR), ('1d', INTERVAL 1 DAY),
           ('1w', INTERVAL 7 DAY), ('1M', INTERVAL 1 MONTH)
), neighbours AS (
    SELECT market_pair_id, timeframe, t, lead(t) OVER (PARTITION BY market_pair_id, timeframe ORDER BY t) AS next
    FROM (SELECT DISTINCT market_pair_id, timeframe, timezone('UTC', open_time::TIMESTAMPTZ) AS t FROM ohlcv)
), due AS (
    SELECT market_pair_id, timeframe, t, unnest(generate_series(t + step, next - INTERVAL 1 MICROSECOND, step)) AS d
    FROM neighbours JOIN steps USING (timeframe)
    WHERE t + step < next
)
SELECT due.market_pair_id, p.symbol, timeframe, min(d) AS first_missing, max(d) AS last_missing, count(*) AS missing_bars,
       epoch_ms(min(d)) AS start_ms, epoch_ms(max(d)) AS end_ms
FROM due LEFT JOIN market_pairs p ON p.id = due.market_pair_id
GROUP BY due.market_pair_id, p.symbol, timeframe, t
