"""Daily rollups and resampling of bars to coarser timeframes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import TIMEFRAME_MILLIS, time_id_key, utc_day
from marketframe.operators.filters import filter_timeframe

VALUES = ["open_price", "high_price", "low_price", "close_price", "volume"]


def daily_endpoint_rollup(bars: DataFrame) -> DataFrame:
    """Per pair and UTC day, combine only the day's first and last bar, across all timeframes.

    The first bar has the earliest open time and the last the latest, ties to
    the lower id. The rollup takes the lower open, higher high, lower low,
    higher close and the summed volume of those two bars (counted once when
    they are the same bar); interior bars are ignored. One hash aggregate
    with map-side partials: ``min_by``/``max_by`` on packed (time, id) keys
    need no sort and no row numbers.
    """
    first_key = time_id_key("open_time", "id")
    last_key = time_id_key("open_time", "id", id_descending=True)
    g = (bars.withColumns({"_first": first_key, "_last": last_key})
         .groupBy("market_pair_id", utc_day("open_time").alias("day"))
         .agg(*[F.min_by(c, "_first").alias(f"f_{c}") for c in VALUES + ["id"]],
              *[F.max_by(c, "_last").alias(f"l_{c}") for c in VALUES + ["id"]]))
    same = F.col("f_id") == F.col("l_id")
    return g.select(
        "market_pair_id", "day",
        F.least("f_open_price", "l_open_price").alias("daily_open"),
        F.greatest("f_high_price", "l_high_price").alias("daily_high"),
        F.least("f_low_price", "l_low_price").alias("daily_low"),
        F.greatest("f_close_price", "l_close_price").alias("daily_close"),
        F.when(same, F.col("f_volume"))
        .otherwise((F.col("f_volume") + F.col("l_volume")).cast("decimal(28,8)"))
        .alias("daily_volume"),
    )


def bucket_start(time: Column, target: str) -> Column:
    """Start of the UTC bucket of ``target`` timeframe holding ``time``.

    Weeks start on Monday (``date_trunc('week')``) and months on the 1st; the
    fixed-length codes up to a day are aligned on the epoch.
    """
    if target == "1w":
        return F.date_trunc("week", time)
    if target == "1M":
        return F.date_trunc("month", time)
    if target == "1d":
        return F.date_trunc("day", time)
    if target == "1h":
        return F.date_trunc("hour", time)
    step = TIMEFRAME_MILLIS[target]
    ms = F.unix_millis(time)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(step)))


def bucket_end(start: Column, target: str) -> Column:
    """Last millisecond of the bucket starting at ``start``."""
    if target == "1M":
        nxt = F.add_months(start, 1).cast("timestamp")
        return F.timestamp_millis(F.unix_millis(nxt) - 1)
    return F.timestamp_millis(F.unix_millis(start) + F.lit(TIMEFRAME_MILLIS[target] - 1))


def resample_bars(bars: DataFrame, source: str, target: str = "1d") -> DataFrame:
    """Resample ``source`` bars into ``target`` bars over every bar of each bucket.

    Repeated bars of one (pair, open_time) count once, as the lowest id's copy.
    Each bucket takes the first open, highest high, lowest low, last close,
    the summed volume and the number of distinct source bars. Rows are
    hash-partitioned once on (pair, bucket); both aggregates below reuse that
    partitioning, so the whole resample costs one shuffle, and a bucket holds
    at most one target bar's worth of source bars whatever the pair's size.
    """
    start = bucket_start(F.col("open_time"), target)
    src = (filter_timeframe(bars, source)
           .select("market_pair_id", "open_time", "id", *VALUES)
           .withColumn("bucket", start)
           .repartition("market_pair_id", "bucket"))
    once = src.groupBy("market_pair_id", "bucket", "open_time").agg(
        *[F.min_by(c, "id").alias(c) for c in VALUES])
    out = once.groupBy("market_pair_id", "bucket").agg(
        F.min_by("open_price", "open_time").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "open_time").alias("close_price"),
        F.sum("volume").cast("decimal(28,8)").alias("volume"),
        F.count(F.lit(1)).alias("bar_count"),
    )
    return out.select(
        "market_pair_id", F.lit(target).alias("timeframe"),
        F.col("bucket").alias("open_time"), bucket_end(F.col("bucket"), target).alias("close_time"),
        "open_price", "high_price", "low_price", "close_price", "volume", "bar_count")
