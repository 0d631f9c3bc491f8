"""What the weekly momentum ranking would have returned, using only bars known at each ranking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe.functions.columns import as_date, midnight, time_id_key, ts_lit, week_anchor_of
from marketframe.operators import aggregates as agg
from marketframe.operators import filters as flt
from marketframe.operators import momentum as mom
from marketframe.plans import ranking as rk
from marketframe.sources.tables import prune_months


def universes_by_anchor(bars: DataFrame, candidates: DataFrame, first: dt.date, last: dt.date,
                        min_bars: int = 330, k: int = 50, coverage_days: int = 365) -> DataFrame:
    """``anchor, market_pair_id, symbol``: the liquid universe as each Sunday's midnight knew it.

    Bars are first added up per pair and day, and only those sums are repeated
    for the anchors that they count for.
    """
    since = week_anchor_of(as_date(agg.VOLUME_SINCE)) - dt.timedelta(days=7)
    day = [F.to_date("open_time").alias("day"), (F.col("open_time") == F.date_trunc("day", "open_time")).alias("sharp")]

    def anchors(days: int):
        return F.explode(rk.sunday_anchors_covering("t", first, last, days)).alias("anchor")

    known = bars.where(F.col("open_time") <= ts_lit(midnight(last)))
    recent = flt.filter_since(known, first - dt.timedelta(days=coverage_days))
    covered = (recent.select("market_pair_id", "open_time").distinct().groupBy("market_pair_id", *day)
               .agg(F.count("*").alias("n"), F.min("open_time").alias("t"))
               .select("market_pair_id", "n", anchors(coverage_days))
               .groupBy("anchor", "market_pair_id").agg(F.sum("n").alias("bar_count")).where(F.col("bar_count") >= min_bars))
    daily = flt.filter_since(flt.filter_timeframe(known, "1d"), agg.VOLUME_SINCE)
    volume = (daily.groupBy("market_pair_id", *day)
              .agg(F.count("*").alias("n"), F.sum("volume").alias("v"), F.min("open_time").alias("t"))
              .select("market_pair_id", "n", "v", anchors((last - since).days))
              .groupBy("anchor", "market_pair_id").agg((F.sum("v").cast("double") / F.sum("n")).alias("avg_daily_volume")))
    best = Window.partitionBy("anchor").orderBy(F.desc("avg_daily_volume"), "market_pair_id")
    return (covered.join(volume, ["anchor", "market_pair_id"]).join(candidates, "market_pair_id")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
            .select("anchor", "market_pair_id", "symbol"))


def closes_by_anchor(daily: DataFrame, first: dt.date, last: dt.date, days: int) -> DataFrame:
    """``anchor, market_pair_id, close``: each pair's latest close in the ``days`` up to each Sunday."""
    seen = daily.withColumn("anchor", F.explode(rk.sunday_anchors_covering("open_time", first, last, days)))
    order = time_id_key("open_time", "id", id_descending=True)
    return seen.groupBy("anchor", "market_pair_id").agg(F.max_by("close_price", order).cast("double").alias("close"))


def momentum_backtest(bars: DataFrame, pairs: DataFrame, first_anchor, last_anchor, min_bars: int = 330, k: int = 50,
                      days: int = 75, trim: int = 14, bucket_size: int = 5) -> DataFrame:
    """Mean return of the ranking's buckets over the week after each Sunday.

    Columns: ``anchor, n_pairs, top_return, bottom_return, all_return, growth``;
    ``growth`` is what one unit held in the top bucket since the first anchor became.
    A pair that stops trading stays in at its last close.
    """
    first, last = week_anchor_of(as_date(first_anchor)), week_anchor_of(as_date(last_anchor))
    week = dt.timedelta(days=7)
    candidates = rk.symbol_candidates(pairs)
    mine = bars.join(candidates.select("market_pair_id"), "market_pair_id", "left_semi")
    universe = universes_by_anchor(mine, candidates, first, last, min_bars, k)
    lo, hi = midnight(first - dt.timedelta(days=days)), midnight(last + week)
    daily = prune_months(flt.filter_timeframe(mine, "1d"), lo, hi).where(F.col("open_time").between(ts_lit(lo), ts_lit(hi)))
    series = (daily.select("market_pair_id", "open_time", "close_price")
              .withColumn("anchor", F.explode(rk.sunday_anchors_covering("open_time", first, last, days)))
              .join(universe, ["anchor", "market_pair_id"]))
    scored = mom.score_series(series, "desc", trim, ("anchor", *rk.SERIES))
    ranked = mom.bucket_ranks(mom.rank_scores(scored, True, ("anchor",)), bucket_size)
    closes = closes_by_anchor(daily, first, last + week, days + 7)
    later = closes.select(F.date_sub("anchor", 7).alias("anchor"), "market_pair_id", F.col("close").alias("exit"))
    held = ranked.join(closes, ["anchor", "market_pair_id"]).join(later, ["anchor", "market_pair_id"])
    gain = F.col("exit") / F.col("close") - 1
    weeks = held.groupBy("anchor").agg(
        F.count("*").alias("n_pairs"), F.avg(F.when(F.col("bucket") == "top", gain)).alias("top_return"),
        F.avg(F.when(F.col("bucket") == "bottom", gain)).alias("bottom_return"), F.avg(gain).alias("all_return"))
    so_far = Window.orderBy("anchor").rowsBetween(Window.unboundedPreceding, 0)
    return weeks.withColumn("growth", F.product(1 + F.col("top_return")).over(so_far))
