SELECT o.market_pair_id, mp.symbol, count(*) AS n_bars,
       CAST(sum(o.volume) AS DOUBLE) / count(*) AS avg_daily_volume
FROM ohlcv o JOIN market_pairs mp ON mp.id = o.market_pair_id
WHERE o.timeframe = '1d' AND o.open_time >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
GROUP BY o.market_pair_id, mp.symbol
