"""Projections and row filters over bars, pairs and listings.

All predicates are plain column comparisons, so Catalyst pushes them into
the Parquet scan (``PushedFilters``) and prunes month partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import as_date, midnight, ts_lit, week_anchor_of
from marketframe.sources.tables import prune_months

# Symbol substrings that mark leveraged tokens (case-sensitive).
LEVERAGED_TOKENS = ("UP", "DOWN", "BULL", "BEAR")
# Symbol substrings that mark stablecoin pairs (case-sensitive).
STABLECOIN_TOKENS = ("BUSD", "USDC")


def project_closes(bars: DataFrame) -> DataFrame:
    """Pair id, symbol, open time and close of each bar."""
    return bars.select("market_pair_id", "symbol", "open_time", "close_price")


def filter_quote_assets(entries: DataFrame, quotes: Iterable[str] = ("USDT", "BTC"),
                        column: str = "quote_asset") -> DataFrame:
    """Listing entries whose quote asset is one of ``quotes`` (exact match)."""
    return entries.where(F.col(column).isin(list(quotes)))


def filter_timeframe(bars: DataFrame, timeframe: str = "1d") -> DataFrame:
    """Bars of one timeframe code (case-sensitive: 1m is a minute, 1M a month)."""
    return bars.where(F.col("timeframe") == F.lit(timeframe))


def filter_since(bars: DataFrame, start) -> DataFrame:
    """Bars opening at or after midnight of ``start``."""
    lo = midnight(start)
    return prune_months(bars, lo).where(F.col("open_time") >= ts_lit(lo))


def filter_trailing_days(bars: DataFrame, as_of, days: int) -> DataFrame:
    """Bars opening at or after midnight ``days`` days before ``as_of``; no upper bound."""
    return filter_since(bars, as_of_minus(as_of, days))


def as_of_minus(as_of, days: int) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=days)


def week_window(as_of, days: int = 75) -> tuple[dt.datetime, dt.datetime]:
    """Bounds of the week-anchored window: ``days`` before the anchor Sunday to that Sunday."""
    anchor = week_anchor_of(as_date(as_of))
    return midnight(anchor - dt.timedelta(days=days)), midnight(anchor)


def filter_week_anchored(bars: DataFrame, as_of, days: int = 75) -> DataFrame:
    """Bars from ``days`` before the latest Sunday on or before ``as_of`` to that Sunday, inclusive."""
    lo, hi = week_window(as_of, days)
    return (prune_months(bars, lo, hi)
            .where(F.col("open_time").between(ts_lit(lo), ts_lit(hi))))


def exclude_tokens(pairs: DataFrame, tokens: Iterable[str], column: str = "symbol") -> DataFrame:
    """Rows whose symbol contains none of ``tokens`` as a case-sensitive substring."""
    cond = F.lit(True)
    for token in tokens:
        cond = cond & ~F.col(column).contains(token)
    return pairs.where(cond)


def exclude_leveraged(pairs: DataFrame, tokens: Iterable[str] = LEVERAGED_TOKENS) -> DataFrame:
    """Drop pairs whose symbol contains UP, DOWN, BULL or BEAR anywhere (``SUPERBTC`` included)."""
    return exclude_tokens(pairs, tokens)


def exclude_stablecoins(pairs: DataFrame, tokens: Iterable[str] = STABLECOIN_TOKENS) -> DataFrame:
    """Drop pairs whose symbol contains BUSD or USDC anywhere."""
    return exclude_tokens(pairs, tokens)


def filter_symbol_suffix(pairs: DataFrame, suffix: str = "BTC") -> DataFrame:
    """Pairs whose symbol text ends with ``suffix``; picks a quote without the currency table."""
    return pairs.where(F.col("symbol").endswith(suffix))


def bars_in_range(bars: DataFrame, pairs: DataFrame, symbol: str, start_ms: int, end_ms: int,
                  timeframe: str) -> DataFrame:
    """One symbol's bars of one timeframe with open time between two epoch-ms instants, inclusive.

    Every pair registered under the symbol contributes; repeated bars stay.
    """
    lo = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=start_ms)
    hi = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=end_ms)
    ids = pairs.where(F.col("symbol") == F.lit(symbol)).select(F.col("id").alias("market_pair_id"))
    picked = (prune_months(filter_timeframe(bars, timeframe), lo, hi)
              .where(F.col("open_time").between(ts_lit(lo), ts_lit(hi))))
    return (picked.join(ids, "market_pair_id", "left_semi")
            .select("id", "market_pair_id", "open_time", "open_price", "high_price", "low_price",
                    "close_price", "volume"))
