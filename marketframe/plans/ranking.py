"""Liquidity universes and momentum rankings.

A ranking is one lazy plan: one scan of the bars yields every candidate
pair's coverage and mean daily volume, the top-k universe (at most k rows)
is broadcast back into a second, time-pruned scan for the price window, and
each universe pair's series is numbered over its distinct rows, trimmed and
fitted, with repeated bars collapsed before any window.
Only the final ranking leaves the cluster.

Universe variants (all take the k most liquid pairs by mean daily volume
since 2022-01-01, symbols ending in BTC without leveraged or stablecoin
tokens):

* ``weekly`` (served): at least 330 distinct open times since 2023-01-01;
  prices from 75 days before the latest Sunday on or before ``as_of`` up to
  that Sunday.
* ``trailing`` (research): at least 365 distinct open times in the 365 days
  before ``as_of``; prices from 75 days before ``as_of`` onwards.
* ``any_history``: any bar since 2023-01-01; prices as ``trailing``.

Coverage and volume have no upper time bound, so a past ``as_of`` sees later
bars unless the caller cuts the bar table first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe.functions.columns import (as_date, log_close, midnight, trade_link, ts_lit,
                                           week_anchor_of)
from marketframe.operators import aggregates as agg
from marketframe.operators import filters as flt
from marketframe.operators import joins
from marketframe.operators import momentum as mom
from marketframe.operators.ordering import score_order
from marketframe.sources.tables import prune_months

VARIANTS = ("weekly", "trailing", "any_history")
DEFAULT_MIN_BARS = {"weekly": 330, "trailing": 365, "any_history": 1}
EXCLUDED_TOKENS = flt.LEVERAGED_TOKENS + flt.STABLECOIN_TOKENS
# A series is grouped by pair; the symbol rides along (it is fixed per pair).
SERIES = ("market_pair_id", "symbol")
TRADE_LINK_TEMPLATE = "https://trade.exchange.example/en/trade/{symbol}?type=spot"


def symbol_candidates(pairs: DataFrame, suffix: str = "BTC",
                      exclude: Sequence[str] = EXCLUDED_TOKENS) -> DataFrame:
    """Pairs passing the symbol rules: ends in ``suffix``, contains none of ``exclude``."""
    picked = flt.exclude_tokens(flt.filter_symbol_suffix(pairs, suffix), exclude)
    return picked.select(F.col("id").alias("market_pair_id"), "symbol")


def _coverage_since(variant: str, as_of, trailing_days: int):
    if variant == "trailing":
        if as_of is None:
            raise ValueError("the trailing universe needs as_of")
        return flt.as_of_minus(as_of, trailing_days)
    if variant in ("weekly", "any_history"):
        return agg.COVERAGE_SINCE
    raise ValueError(f"unknown universe variant {variant!r}")


def liquid_universe(bars: DataFrame, pairs: DataFrame, variant: str = "weekly", as_of=None,
                    min_bars: int | None = None, k: int = 50, trailing_days: int = 365,
                    volume_since=agg.VOLUME_SINCE, suffix: str = "BTC",
                    exclude: Sequence[str] = EXCLUDED_TOKENS) -> DataFrame:
    """Up to ``k`` candidate pairs with enough history, by mean daily volume.

    Columns: ``volume_rank, market_pair_id, symbol, avg_daily_volume, bar_count``.
    Pairs sharing a symbol stay separate rows.
    """
    if min_bars is None:
        min_bars = DEFAULT_MIN_BARS[variant]
    candidates = symbol_candidates(pairs, suffix, exclude)
    cand_bars = bars.join(candidates.select("market_pair_id"), "market_pair_id", "left_semi")
    stats = agg.liquidity_stats(cand_bars, _coverage_since(variant, as_of, trailing_days),
                                volume_since)
    covered = stats.where((F.col("bar_count") >= min_bars) & (F.col("n_bars") > 0))
    top = agg.top_k_by_volume(covered.join(candidates, "market_pair_id"), k)
    return top.select("volume_rank", "market_pair_id", "symbol", "avg_daily_volume", "bar_count")


def price_window(bars: DataFrame, variant: str, as_of, days: int = 75) -> DataFrame:
    """Daily bars in the variant's price window."""
    daily = flt.filter_timeframe(bars, "1d")
    if variant == "weekly":
        return flt.filter_week_anchored(daily, as_of, days)
    return flt.filter_trailing_days(daily, as_of, days)


def universe_closes(bars: DataFrame, pairs: DataFrame, variant: str = "weekly", as_of=None,
                    days: int = 75, universe: DataFrame | None = None, **universe_args) -> DataFrame:
    """Daily closes of the universe over the variant's price window, repeated rows kept."""
    if universe is None:
        universe = liquid_universe(bars, pairs, variant, as_of, **universe_args)
    window = price_window(bars, variant, as_of, days)
    return flt.project_closes(joins.restrict_to_universe(window, universe))


def _ranked_output(scored: DataFrame, ascending: bool, partition: Sequence[str] = (),
                   n: int = 5) -> DataFrame:
    ranked = mom.bucket_ranks(mom.rank_scores(scored, ascending, partition), n)
    return ranked.select(*partition, "rank", "market_pair_id", "symbol", mom.rounded("score"),
                         "bucket")


def momentum_ranking(bars: DataFrame, pairs: DataFrame, as_of, variant: str = "weekly",
                     min_bars: int | None = None, k: int = 50, days: int = 75, trim: int = 14,
                     order: str = "desc", bucket_size: int = 5) -> DataFrame:
    """Rank the universe by momentum: slope × R² of log daily close on bar position.

    ``order='desc'`` is the served form: the series runs newest first, the
    oldest ``trim`` bars are dropped and the lowest score ranks first (x runs
    backwards in time, so a rising price scores negative). ``order='asc'``
    fits oldest first, drops the newest ``trim`` bars and ranks the highest
    score first. Pairs with fewer than two points or a close of zero or below
    are not ranked. Columns: ``rank, market_pair_id, symbol, score, bucket``.
    """
    closes = universe_closes(bars, pairs, variant, as_of, days, min_bars=min_bars, k=k)
    scored = mom.score_series(closes, order, trim, SERIES)
    return _ranked_output(scored, ascending=(order == "desc"), n=bucket_size)


def ranking_with_trade_links(bars: DataFrame, pairs: DataFrame, as_of,
                             template: str = TRADE_LINK_TEMPLATE, **ranking_args) -> DataFrame:
    """The served ranking as a page shows it: rank, symbol, bucket and a trade link, no score."""
    ranked = momentum_ranking(bars, pairs, as_of, **ranking_args)
    return ranked.select("rank", "market_pair_id", "symbol", "bucket",
                         trade_link("symbol", template).alias("trade_link"))


def momentum_diagnostics(bars: DataFrame, pairs: DataFrame, as_of, variant: str = "trailing",
                         min_bars: int | None = None, k: int = 50, days: int = 75,
                         trim: int = 14) -> DataFrame:
    """Slope, R² and score of every scored universe pair, highest score first.

    Columns: ``position, market_pair_id, symbol, slope, r2, score``.
    """
    closes = universe_closes(bars, pairs, variant, as_of, days, min_bars=min_bars, k=k)
    scored = mom.score_series(closes, "desc", trim, SERIES)
    ranked = mom.rank_scores(scored, ascending=False, rank_col="position")
    return ranked.select("position", "market_pair_id", "symbol", mom.rounded("slope"),
                         mom.rounded("r2"), mom.rounded("score"))


def momentum_scores_all_pairs(bars: DataFrame, pairs: DataFrame, as_of, days: int = 75,
                              trim: int = 14) -> DataFrame:
    """Score of every pair with a daily bar in the served weekly window, any quote, no universe.

    Columns: ``market_pair_id, symbol, n_points, slope, r2, score``; the fit is
    null with fewer than two points left after trimming or a close ≤ 0.
    """
    window = price_window(bars, "weekly", as_of, days)
    names = pairs.select(F.col("id").alias("market_pair_id"), "symbol")
    closes = window.select("market_pair_id", "open_time", "close_price").join(names, "market_pair_id")
    scored = mom.score_series(closes, "desc", trim, SERIES)
    return (scored
            .select("market_pair_id", "symbol", "n_points", mom.rounded("slope"), mom.rounded("r2"),
                    mom.rounded("score")))


def sunday_anchors_covering(open_time, first: dt.date, last: dt.date, days: int) -> F.Column:
    """Sundays between ``first`` and ``last`` whose ``days``-day window holds ``open_time``.

    A window anchored on Sunday ``a`` spans midnight of ``a - days`` to
    midnight of ``a``, so a bar belongs to at most ``days // 7 + 1`` anchors:
    the fan-out is bounded, it is not a cross join with the anchor list.
    """
    t = F.col(open_time) if isinstance(open_time, str) else open_time
    day = F.to_date(t)
    at_midnight = t == day.cast("timestamp")
    lo = F.when(at_midnight, day).otherwise(F.date_add(day, 1))
    lo = F.greatest(lo, F.lit(first))
    lo = F.date_add(lo, F.pmod(F.lit(8) - F.dayofweek(lo), F.lit(7)))  # round up to a Sunday
    hi = F.least(F.date_add(day, days), F.lit(last))
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS")))


def weekly_momentum_history(bars: DataFrame, pairs: DataFrame, first_anchor, last_anchor,
                            min_bars: int | None = None, k: int = 50, days: int = 75,
                            trim: int = 14, bucket_size: int = 5) -> DataFrame:
    """The served weekly ranking recomputed for every Sunday from ``first_anchor`` to ``last_anchor``.

    The universe does not depend on the anchor (coverage and volume use all
    stored bars), so it is computed once. Each daily close is replicated to
    the anchors whose window holds it and every (anchor, pair) series is
    fitted in the same shuffle. Columns: ``anchor, rank, market_pair_id,
    symbol, score, bucket``.
    """
    first = week_anchor_of(as_date(first_anchor))
    last = week_anchor_of(as_date(last_anchor))
    universe = liquid_universe(bars, pairs, "weekly", min_bars=min_bars, k=k)
    lo, hi = midnight(first - dt.timedelta(days=days)), midnight(last)
    daily = prune_months(flt.filter_timeframe(bars, "1d"), lo, hi).where(
        F.col("open_time").between(ts_lit(lo), ts_lit(hi)))
    closes = flt.project_closes(joins.restrict_to_universe(daily, universe))
    per_anchor = closes.withColumn(
        "anchor", F.explode(sunday_anchors_covering("open_time", first, last, days)))
    scored = mom.score_series(per_anchor, "desc", trim, ("anchor",) + SERIES)
    return _ranked_output(scored, ascending=True, partition=("anchor",), n=bucket_size)


def weekly_scores_all_pairs(bars: DataFrame, pairs: DataFrame, first_anchor, last_anchor, days: int = 75, trim: int = 14) -> DataFrame:
    """Score of every pair for every Sunday, any quote, with its ``rank`` from the lowest score of that Sunday.

    Columns: ``anchor, rank, market_pair_id, symbol, score``. Pairs without a score are left out.
    """
    first, last = week_anchor_of(as_date(first_anchor)), week_anchor_of(as_date(last_anchor))
    lo, hi = midnight(first - dt.timedelta(days=days)), midnight(last)
    daily = prune_months(flt.filter_timeframe(bars, "1d"), lo, hi).where(F.col("open_time").between(ts_lit(lo), ts_lit(hi)))
    closes = daily.select("market_pair_id", "open_time", "close_price").withColumn(
        "anchor", F.explode(sunday_anchors_covering("open_time", first, last, days)))
    fits = mom.score_series(closes, "desc", trim, ("anchor", "market_pair_id")).where("score is not null")
    names = pairs.select(F.col("id").alias("market_pair_id"), "symbol")
    scores = fits.join(names, "market_pair_id").select("anchor", "market_pair_id", "symbol", mom.rounded("score"))
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(*score_order()))
    return scores.select("anchor", place.cast("bigint").alias("rank"), "market_pair_id", "symbol", "score")


def pair_log_series(bars: DataFrame, market_pair_id: int, as_of, days: int = 75,
                    trim: int = 14) -> DataFrame:
    """One pair's trimmed, newest-first series: ``position, open_time, close_price, log_close``."""
    window = flt.filter_trailing_days(flt.filter_timeframe(bars, "1d"), as_of, days)
    one = (window.where(F.col("market_pair_id") == F.lit(market_pair_id))
           .select("market_pair_id", "open_time", "close_price"))
    series = mom.trim_series_tail(mom.place_series(one, "desc"), trim)
    return series.select(F.col("x").alias("position"), "open_time", "close_price",
                         log_close("close_price").alias("log_close"))


def trend_fit_by_period(bars: DataFrame, start, end) -> DataFrame:
    """Least-squares trend of log daily close on position, oldest first, per pair over a date range.

    Columns: ``market_pair_id, n, slope, intercept, r2``.
    """
    lo, hi = midnight(start), midnight(as_date(end) + dt.timedelta(days=1))
    daily = prune_months(flt.filter_timeframe(bars, "1d"), lo, hi).where(
        (F.col("open_time") >= ts_lit(lo)) & (F.col("open_time") < ts_lit(hi)))
    series = mom.place_series(daily.select("market_pair_id", "open_time", "close_price"), "asc")
    fit = mom.trend_fit(series)
    return fit.select("market_pair_id", "n", mom.rounded("slope"),
                      mom.rounded("intercept"), mom.rounded("r2"))


def top_volume_pairs(bars: DataFrame, pairs: DataFrame, k: int = 50, since=agg.VOLUME_SINCE,
                     exclude: Sequence[str] = flt.LEVERAGED_TOKENS) -> DataFrame:
    """The ``k`` most liquid non-leveraged pairs of any quote by mean daily volume since ``since``.

    Volumes in different quote assets are compared as they are.
    Columns: ``rank, market_pair_id, symbol, avg_daily_volume``.
    """
    names = flt.exclude_tokens(pairs, exclude).select(F.col("id").alias("market_pair_id"), "symbol")
    vols = agg.avg_daily_volume(bars.join(names.select("market_pair_id"), "market_pair_id",
                                          "left_semi"), since)
    top = agg.top_k_by_volume(vols.join(names, "market_pair_id"), k, rank_col="rank")
    return top.select("rank", "market_pair_id", "symbol", "avg_daily_volume")
