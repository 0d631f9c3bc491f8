SELECT market_pair_id, day,
       least(head.open_price, tail.open_price) AS daily_open,
       greatest(head.high_price, tail.high_price) AS daily_high,
       least(head.low_price, tail.low_price) AS daily_low,
       greatest(head.close_price, tail.close_price) AS daily_close,
       CAST(head.volume + if(head.id = tail.id, 0, tail.volume) AS DECIMAL(28, 8)) AS daily_volume
FROM (
    SELECT market_pair_id, CAST(timezone('UTC', open_time) AS DATE) AS day,
           first(bar ORDER BY open_time, id) AS head, first(bar ORDER BY open_time DESC, id) AS tail
    FROM (SELECT market_pair_id, open_time, id, ohlcv AS bar FROM ohlcv)
    GROUP BY ALL
)
