SELECT market_pair_id, timeframe, open_time, count(*) AS copies, min(id) AS first_id, max(id) AS last_id,
       (min(open_price) = max(open_price) AND min(high_price) = max(high_price)
        AND min(low_price) = max(low_price) AND min(close_price) = max(close_price)
        AND min(volume) = max(volume)) AS agree
FROM ohlcv
GROUP BY market_pair_id, timeframe, open_time
HAVING count(*) >= 2
