WITH l AS (
    SELECT DISTINCT ON (listing_id) * FROM exchange_listings ORDER BY listing_id
),
e AS (
    SELECT listing_id, exchange_id, fetched_at, unnest(symbols) AS e,
           generate_subscripts(symbols, 1) - 1 AS position
    FROM l
)
SELECT listing_id, exchange_id, fetched_at, CAST(position AS BIGINT) AS position,
       e.symbol AS symbol, e.baseAsset AS base_asset, e.quoteAsset AS quote_asset
FROM e
