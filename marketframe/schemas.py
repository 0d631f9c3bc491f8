"""Declared schemas of the stored tables and of the landed payloads.

Every read passes one of these schemas explicitly, so that a stored table
never depends on schema inference (for instance ``timeframe='1d'`` would be
inferred as the double ``1.0`` if it were ever a partition directory).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(38, 20)
VOLUME = DecimalType(28, 8)

# Timeframe codes of a stored bar, case-sensitive: 1m is a minute, 1M a month.
TIMEFRAMES = ("1m", "5m", "15m", "30m", "1h", "4h", "12h", "1d", "1w", "1M")

# Length limits of the declared VARCHAR columns.
SYMBOL_MAX = 50
NAME_MAX = 255


def _f(name, dtype, nullable=False):
    return StructField(name, dtype, nullable)


EXCHANGES = StructType([
    _f("id", LongType()),
    _f("name", StringType()),
    _f("url", StringType(), True),
    _f("is_active", BooleanType()),
    _f("created_at", TimestampType()),
    _f("updated_at", TimestampType()),
])

CRYPTOCURRENCIES = StructType([
    _f("id", LongType()),
    _f("name", StringType(), True),
    _f("symbol", StringType()),
    _f("is_active", BooleanType()),
    _f("created_at", TimestampType()),
    _f("updated_at", TimestampType()),
])

MARKET_PAIRS = StructType([
    _f("id", LongType()),
    _f("base_currency_id", LongType()),
    _f("quote_currency_id", LongType()),
    _f("symbol", StringType()),
    _f("exchange_id", LongType()),
    _f("is_active", BooleanType()),
    _f("created_at", TimestampType()),
    _f("updated_at", TimestampType()),
])

OHLCV = StructType([
    _f("id", LongType()),
    _f("market_pair_id", LongType()),
    _f("data_type", StringType()),
    _f("timeframe", StringType()),
    _f("open_price", PRICE),
    _f("high_price", PRICE),
    _f("low_price", PRICE),
    _f("close_price", PRICE),
    _f("volume", VOLUME),
    _f("open_time", TimestampType()),
    _f("close_time", TimestampType()),
    _f("created_at", TimestampType()),
])

# Partition column of the stored bar table: the first day of the bar's month.
OPEN_MONTH = "open_month"
OHLCV_STORED = StructType(OHLCV.fields + [_f(OPEN_MONTH, DateType(), True)])

# Weekly and monthly bars kept beside the bar table, in months by their start.
ROLLUPS = StructType([
    _f("market_pair_id", LongType()),
    _f("timeframe", StringType()),
    _f("open_time", TimestampType()),
    _f("close_time", TimestampType()),
    _f("open_price", PRICE),
    _f("high_price", PRICE),
    _f("low_price", PRICE),
    _f("close_price", PRICE),
    _f("volume", VOLUME),
    _f("bar_count", LongType()),
    _f(OPEN_MONTH, DateType(), True),
])

LISTING_ENTRY = StructType([
    StructField("symbol", StringType(), True),
    StructField("baseAsset", StringType(), True),
    StructField("quoteAsset", StringType(), True),
])

EXCHANGE_LISTINGS = StructType([
    _f("listing_id", LongType()),
    _f("exchange_id", LongType()),
    _f("fetched_at", TimestampType()),
    _f("symbols", ArrayType(LISTING_ENTRY, True)),
])

KLINE_RESPONSES = StructType([
    _f("response_id", LongType()),
    _f("symbol", StringType()),
    _f("timeframe", StringType()),
    _f("page_no", IntegerType()),
    _f("status", IntegerType()),
    _f("body", StringType(), True),
    _f("fetched_at", TimestampType()),
])

# A kline body: a JSON array of positional arrays. Reading every element as
# text keeps numbers exactly as written and lets each field be cast on its own.
KLINE_BODY = ArrayType(ArrayType(StringType(), True), True)

STORED_TABLES = {
    "exchanges": EXCHANGES,
    "cryptocurrencies": CRYPTOCURRENCIES,
    "market_pairs": MARKET_PAIRS,
    "ohlcv": OHLCV,
}

PAYLOADS = {
    "exchange_listings": EXCHANGE_LISTINGS,
    "kline_responses": KLINE_RESPONSES,
    "new_listings": EXCHANGE_LISTINGS,
    "new_kline_responses": KLINE_RESPONSES,
}

ALL_TABLES = {**STORED_TABLES, **PAYLOADS}

# Columns of a decoded bar before the writer gives it an id and a load time.
BAR_COLUMNS = [
    "market_pair_id", "data_type", "timeframe", "open_price", "high_price", "low_price",
    "close_price", "volume", "open_time", "close_time",
]
BAR_KEY = ["market_pair_id", "timeframe", "open_time"]
