"""Equi-joins between bars and the dimension tables.

Dimension sides are left to Spark's planner: while their estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` they are broadcast, beyond it
the join falls back to a shuffled join, and AQE revisits the choice with
runtime sizes. Explicit broadcasts are used only for sides whose row count
is bounded by construction (a top-k universe, a one-row aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_by_quote(pairs: DataFrame, currencies: DataFrame, quote: str) -> DataFrame:
    """Pairs whose quote currency has symbol ``quote``, with both currency symbols.

    Currencies are joined on their primary key, so currencies sharing a symbol
    never multiply rows; a pair whose base currency is missing keeps a null
    base symbol.
    """
    q = (currencies.where(F.col("symbol") == F.lit(quote))
         .select(F.col("id").alias("quote_currency_id"),
                 F.col("symbol").alias("quote_currency_symbol")))
    b = currencies.select(F.col("id").alias("base_currency_id"),
                          F.col("symbol").alias("base_currency_symbol"))
    return (pairs.join(q, "quote_currency_id")
            .join(b, "base_currency_id", "left")
            .select("id", "symbol", "base_currency_symbol", "quote_currency_symbol"))


def bars_with_symbol(bars: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each bar with its pair symbol; a bar whose pair is missing gives no row."""
    p = pairs.select(F.col("id").alias("market_pair_id"), "symbol")
    return (bars.join(p, "market_pair_id")
            .select("id", "market_pair_id", "symbol", "timeframe", "open_time", "close_price"))


def bars_for_base(bars: DataFrame, pairs: DataFrame, currencies: DataFrame,
                  base: str = "ETH") -> DataFrame:
    """All bars of one base asset, over every quote, exchange and timeframe."""
    c = (currencies.where(F.col("symbol") == F.lit(base))
         .select(F.col("id").alias("base_currency_id"), F.col("symbol").alias("base_symbol"),
                 F.col("name").alias("base_name")))
    p = (pairs.join(c, "base_currency_id")
         .select(F.col("id").alias("market_pair_id"), F.col("symbol").alias("pair_symbol"),
                 F.col("exchange_id").alias("pair_exchange_id"), "base_symbol", "base_name"))
    return (bars.join(p, "market_pair_id")
            .select("id", "market_pair_id", "pair_symbol", "pair_exchange_id", "base_symbol",
                    "base_name", "timeframe", "open_time", "open_price", "high_price",
                    "low_price", "close_price", "volume"))


def bars_for_quote(bars: DataFrame, pairs: DataFrame, currencies: DataFrame,
                   quote: str = "BTC") -> DataFrame:
    """Bars of every pair quoted in ``quote``, with pair, base and quote symbols."""
    p = pairs_by_quote(pairs, currencies, quote).withColumnRenamed("id", "market_pair_id")
    return (bars.join(p, "market_pair_id")
            .select("id", "market_pair_id", "symbol", "base_currency_symbol",
                    "quote_currency_symbol", "timeframe", "open_time", "close_price"))


def quote_bars(bars: DataFrame, pairs: DataFrame, currencies: DataFrame, quote: str) -> DataFrame:
    """Bars of pairs quoted in ``quote`` (a semi-join: no dimension columns are added)."""
    ids = (pairs_by_quote(pairs, currencies, quote)
           .select(F.col("id").alias("market_pair_id")))
    return bars.join(ids, "market_pair_id", "left_semi")


def restrict_to_covered(bars: DataFrame, covered: DataFrame) -> DataFrame:
    """Bars of pairs present in ``covered`` (a semi-join on the pair id)."""
    return bars.join(covered.select("market_pair_id"), "market_pair_id", "left_semi")


def restrict_to_universe(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Bars of a top-k universe with the universe's symbol attached.

    Spark broadcasts the universe if its size allows, and shuffles otherwise.
    """
    return bars.join(universe.select("market_pair_id", "symbol"), "market_pair_id")


def bars_at_latest_time(quote_bars_df: DataFrame, timeframe: str = "1d") -> DataFrame:
    """Bars of ``timeframe`` opening exactly at the newest open time over all timeframes.

    The newest time is an uncorrelated scalar subquery, evaluated once.
    """
    latest = quote_bars_df.agg(F.max("open_time")).scalar()
    return quote_bars_df.where((F.col("timeframe") == F.lit(timeframe))
                               & (F.col("open_time") == latest))


def missing_currencies(symbols: DataFrame, existing: DataFrame) -> DataFrame:
    """Symbols whose exact text matches no existing currency symbol."""
    return symbols.join(existing.select("symbol"), "symbol", "left_anti")
