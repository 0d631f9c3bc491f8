"""Per-pair aggregates over the bar table.

Aggregates keyed by pair are skew-safe by construction: Spark aggregates
partially on the map side, so a pair holding a large share of all rows sends
one partial row per map task, not its rows. Exact distinct counts of open times
come from bitmaps, which merge in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe.operators.filters import as_of_minus, filter_since, filter_timeframe

VOLUME_SINCE = "2022-01-01"
COVERAGE_SINCE = "2023-01-01"


def _mean_volume(vol_sum, n) -> F.Column:
    """Mean volume as a double: the exact decimal sum divided by the row count."""
    return F.when(n > 0, vol_sum.cast("double") / n)


def avg_daily_volume(bars: DataFrame, since=VOLUME_SINCE) -> DataFrame:
    """Mean volume and count of a pair's daily bars since ``since``; a missing day is not a zero."""
    daily = filter_since(filter_timeframe(bars, "1d"), since)
    return (daily.groupBy("market_pair_id")
            .agg(F.count(F.lit(1)).alias("n_bars"), F.sum("volume").alias("vol_sum"))
            .select("market_pair_id", "n_bars",
                    _mean_volume(F.col("vol_sum"), F.col("n_bars")).alias("avg_daily_volume")))


def bar_coverage(bars: DataFrame, since=COVERAGE_SINCE) -> DataFrame:
    """Exact number of distinct open times per pair since ``since``, over all timeframes.

    Each whole minute is a bit in its pair's bitmap of about three weeks. Bitmaps are
    built and merged before the shuffle, so single open times never move; only times
    between whole minutes are counted as they are.
    """
    micros = F.unix_micros("open_time")
    whole = micros % 60_000_000 == 0
    minute = F.when(whole, F.floor(micros / F.lit(60_000_000))).cast("bigint")
    maps = (filter_since(bars, since)
            .groupBy("market_pair_id", F.bitmap_bucket_number(minute).alias("bucket"), F.when(~whole, F.col("open_time")).alias("between"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(minute)).alias("minutes")))
    times = F.when(F.col("between").isNotNull(), F.lit(1)).otherwise(F.bitmap_count("minutes"))
    return maps.groupBy("market_pair_id").agg(F.sum(times).cast("bigint").alias("bar_count"))


def covered_pairs(bars: DataFrame, since=COVERAGE_SINCE, min_bars: int = 330) -> DataFrame:
    """Pairs with at least ``min_bars`` distinct open times since ``since``."""
    return bar_coverage(bars, since).where(F.col("bar_count") >= min_bars)


def covered_pairs_trailing(bars: DataFrame, as_of, days: int = 365, min_bars: int = 365) -> DataFrame:
    """Pairs with at least ``min_bars`` distinct open times in the ``days`` before ``as_of``."""
    return covered_pairs(bars, as_of_minus(as_of, days), min_bars)


def approx_bar_coverage(bars: DataFrame, since=COVERAGE_SINCE, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct open times per pair since ``since``.

    With ``rsd=0.01`` the estimate is well within 5% for any pair; it needs no
    exact per-key set, so it is a cheap screen before the exact count.
    """
    recent = filter_since(bars, since)
    return (recent.groupBy("market_pair_id")
            .agg(F.approx_count_distinct("open_time", rsd).cast("bigint").alias("approx_bar_count")))


def liquidity_stats(bars: DataFrame, coverage_since, volume_since=VOLUME_SINCE) -> DataFrame:
    """Coverage and daily-volume statistics of every pair.

    Returns ``market_pair_id, bar_count, n_bars, avg_daily_volume`` where
    ``bar_count`` is the exact number of distinct open times since
    ``coverage_since`` over all timeframes and the volume figures cover daily
    bars since ``volume_since``.

    Both halves combine rows before the shuffle: coverage sends one bitmap per
    pair, three weeks and task, volume one partial row per pair and task. Both
    end up as one row per pair, joined on the pair id.
    """
    coverage = bar_coverage(bars, coverage_since)
    volume = avg_daily_volume(bars, volume_since)
    return (coverage.join(volume, "market_pair_id", "full")
            .select("market_pair_id",
                    F.coalesce("bar_count", F.lit(0)).cast("bigint").alias("bar_count"),
                    F.coalesce("n_bars", F.lit(0)).cast("bigint").alias("n_bars"),
                    "avg_daily_volume"))


def top_k_by_volume(volumes: DataFrame, k: int = 50, rank_col: str = "volume_rank") -> DataFrame:
    """The ``k`` highest mean volumes, ties by lower pair id, ranked from 1.

    ``orderBy(...).limit(k)`` plans as a top-k (``TakeOrderedAndProject``):
    every task keeps only its k best rows, so the final step sees at most
    k rows per task; the rank is numbered over those k rows.
    """
    order = [F.col("avg_daily_volume").desc(), F.col("market_pair_id").asc()]
    top = volumes.where(F.col("avg_daily_volume").isNotNull()).orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def latest_open_time(quote_bars_df: DataFrame) -> DataFrame:
    """Newest open time over all the given bars, as one row."""
    return quote_bars_df.agg(F.max("open_time").alias("latest_open_time"))


def last_entries(quote_bars_df: DataFrame, timeframe: str = "1d", scope: str = "pair") -> DataFrame:
    """Each pair's last open time of ``timeframe``.

    ``scope='pair'`` keeps every pair with a bar of the timeframe.
    ``scope='global'`` keeps only pairs with a bar of the timeframe at the
    newest open time over all timeframes of the given bars, so a pair that
    falls behind is not selected and one newer bar of another timeframe
    empties the result.
    """
    tf = filter_timeframe(quote_bars_df, timeframe)
    if scope == "global":
        latest = quote_bars_df.agg(F.max("open_time")).scalar()
        tf = tf.where(F.col("open_time") == latest)
    elif scope != "pair":
        raise ValueError(f"unknown scope {scope!r}")
    return tf.groupBy("market_pair_id").agg(F.max("open_time").alias("last_open_time"))


def collect_series(closes: DataFrame, order: str = "desc") -> DataFrame:
    """Per pair, its (open_time, close_price) points as one array, newest first by default.

    The array of a pair is bounded by the window of its closes (one point per
    stored bar of the window).
    """
    points = F.collect_list(F.struct("open_time", "close_price"))
    return (closes.groupBy("market_pair_id", "symbol")
            .agg(F.sort_array(points, asc=(order == "asc")).alias("series")))


def distinct_symbols(closes: DataFrame) -> DataFrame:
    """Symbols that have data among the given closes."""
    return closes.select("symbol").distinct()


def duplicate_bar_report(bars: DataFrame) -> DataFrame:
    """Bar keys stored more than once, with the copy count, id range and whether copies agree."""
    vals = ["open_price", "high_price", "low_price", "close_price", "volume"]
    agree = F.lit(True)
    aggs = [F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"),
            F.max("id").alias("last_id")]
    for c in vals:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
        agree = agree & (F.col(f"min_{c}") == F.col(f"max_{c}"))
    return (bars.groupBy("market_pair_id", "timeframe", "open_time").agg(*aggs)
            .where(F.col("copies") >= 2)
            .select("market_pair_id", "timeframe", "open_time", "copies", "first_id", "last_id",
                    agree.alias("agree")))


def lagging_pairs(quote_bars_df: DataFrame, timeframe: str = "1d") -> DataFrame:
    """Pairs whose last bar of ``timeframe`` is older than the newest one of all the given pairs.

    ``days_behind`` is the number of whole days between the two open times.
    """
    last = last_entries(quote_bars_df, timeframe, "pair")
    newest = filter_timeframe(quote_bars_df, timeframe).agg(F.max("open_time")).scalar()
    micros = F.unix_micros(newest) - F.unix_micros(F.col("last_open_time"))
    return (last.where(F.col("last_open_time") < newest)
            .select("market_pair_id", "last_open_time",
                    F.floor(micros / F.lit(86_400_000_000)).cast("bigint").alias("days_behind")))


def bad_price_bars(bars: DataFrame) -> DataFrame:
    """One row per bar and price problem: non-positive prices, or a high or low outside the body."""
    o, h, lo, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    problems = F.array(
        F.when((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0), F.lit("non_positive")),
        F.when((h < o) | (h < c) | (h < lo), F.lit("high_below")),
        F.when((lo > o) | (lo > c), F.lit("low_above")),
    )
    return (bars.select("id", "market_pair_id", "timeframe", "open_time",
                        F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")))
