WITH kept AS (
    SELECT * REPLACE (timezone('UTC', open_time::TIMESTAMPTZ) AS open_time) FROM ohlcv
    QUALIFY row_number() OVER (PARTITION BY market_pair_id, timeframe, open_time ORDER BY id) = 1
), spans(timeframe, finer, length) AS (
    VALUES ('1d', '4h', INTERVAL 1 DAY), ('1w', '1d', INTERVAL 7 DAY), ('1M', '1d', INTERVAL 1 MONTH)
)
SELECT c.market_pair_id, c.timeframe, c.open_time, count(*) AS found_bars,
       CASE c.timeframe WHEN '1d' THEN 6 WHEN '1w' THEN 7 ELSE day(last_day(c.open_time)) END AS expected_bars,
       list_filter([
           CASE WHEN any_value(c.open_price) <> arg_min(f.open_price, f.open_time) THEN 'open' END,
           CASE WHEN any_value(c.high_price) <> max(f.high_price) THEN 'high' END,
           CASE WHEN any_value(c.low_price) <> min(f.low_price) THEN 'low' END,
           CASE WHEN any_value(c.close_price) <> arg_max(f.close_price, f.open_time) THEN 'close' END,
           CASE WHEN any_value(c.volume) <> sum(f.volume) THEN 'volume' END], lambda x: x IS NOT NULL) AS differing
FROM kept c JOIN spans s USING (timeframe)
JOIN kept f ON f.market_pair_id = c.market_pair_id AND f.timeframe = s.finer
           AND f.open_time >= c.open_time AND f.open_time < c.open_time + s.length
GROUP BY c.market_pair_id, c.timeframe, c.open_time
