"""Landed exchange listings: one fetched listing per row, its symbols in the exchange's order."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTRY_FIELDS = ("symbol", "base_asset", "quote_asset")


def read_exchange_info(listings: DataFrame) -> DataFrame:
    """One row per listed symbol of every distinct listing, with its 0-based ``position``.

    Values are copied as they are (nulls, case and spaces kept); an entry
    repeated within a listing gives one row per occurrence.
    """
    distinct = listings.dropDuplicates(["listing_id"])
    return (distinct.select("listing_id", "exchange_id", "fetched_at",
                            F.posexplode("symbols").alias("position", "e"))
            .select("listing_id", "exchange_id", "fetched_at",
                    F.col("position").cast("bigint").alias("position"),
                    F.col("e.symbol").alias("symbol"), F.col("e.baseAsset").alias("base_asset"),
                    F.col("e.quoteAsset").alias("quote_asset")))


def newest_listing(listings: DataFrame, exchange_id: int = 1) -> DataFrame:
    """Entries of the exchange's listing with the latest fetch time (ties: higher listing id).

    The newest listing id is an uncorrelated scalar subquery, so only that
    listing's row is exploded.
    """
    mine = listings.where(F.col("exchange_id") == F.lit(exchange_id))
    newest_id = mine.select(
        F.max_by("listing_id", F.struct("fetched_at", "listing_id"))).scalar()
    return read_exchange_info(mine.where(F.col("listing_id") == newest_id))


def split_null_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split entries into (complete, quarantined); quarantined entries have a null field."""
    complete = F.lit(True)
    for c in ENTRY_FIELDS:
        complete = complete & F.col(c).isNotNull()
    return entries.where(complete), entries.where(~complete)


def first_occurrences(entries: DataFrame) -> DataFrame:
    """Entries with a repeated symbol count once, at their first position in the listing."""
    first = F.min_by(F.struct(*[c for c in entries.columns if c != "symbol"]), F.col("position"))
    return entries.groupBy("symbol").agg(first.alias("e")).select("symbol", "e.*")


def kept_entries(listings: DataFrame, exchange_id: int = 1,
                 quotes: Iterable[str] = ("USDT", "BTC")) -> DataFrame:
    """Complete entries of the newest listing whose quote is in ``quotes``."""
    complete, _ = split_null_entries(newest_listing(listings, exchange_id))
    return complete.where(F.col("quote_asset").isin(list(quotes)))


def currency_symbols(entries: DataFrame) -> DataFrame:
    """Distinct base and quote symbols with ``first_seen`` = min(2 × position + side).

    Side is 0 for the base and 1 for the quote, so a base is seen before the
    quote of the same entry.
    """
    sides = entries.select(
        F.explode(F.array(
            F.struct(F.col("base_asset").alias("symbol"), (F.col("position") * 2).alias("seen")),
            F.struct(F.col("quote_asset").alias("symbol"), (F.col("position") * 2 + 1).alias("seen")),
        )).alias("s"))
    return (sides.groupBy(F.col("s.symbol").alias("symbol"))
            .agg(F.min("s.seen").cast("bigint").alias("first_seen")))
