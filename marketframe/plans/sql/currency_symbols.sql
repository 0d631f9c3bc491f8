WITH newest AS (
    SELECT symbols FROM exchange_listings WHERE exchange_id = 1
    ORDER BY fetched_at DESC, listing_id DESC LIMIT 1
),
e AS (
    SELECT unnest(symbols) AS e, generate_subscripts(symbols, 1) - 1 AS pos FROM newest
),
complete AS (
    SELECT e.symbol AS symbol, e.baseAsset AS base, e.quoteAsset AS quote, pos FROM e
    WHERE e.symbol IS NOT NULL AND e.baseAsset IS NOT NULL AND e.quoteAsset IS NOT NULL
),
firsts AS (
    SELECT symbol, arg_min(base, pos) AS base, arg_min(quote, pos) AS quote, min(pos) AS pos
    FROM complete GROUP BY symbol
),
kept AS (SELECT * FROM firsts WHERE quote IN ('USDT', 'BTC')),
sides AS (
    SELECT base AS symbol, 2 * pos AS seen FROM kept
    UNION ALL
    SELECT quote AS symbol, 2 * pos + 1 AS seen FROM kept
),
symbols AS (SELECT symbol, CAST(min(seen) AS BIGINT) AS first_seen FROM sides GROUP BY symbol)
SELECT symbol, first_seen FROM symbols
