"""Ready-to-run jobs over a folder of tables, one per report or load.

Each job takes a session and the folder holding the tables as
``{folder}/{name}.parquet`` and returns a DataFrame with the job's default
parameters. Parameters that depend on the data default to the data itself:
``as_of`` is the day of the newest stored daily bar, and the weekly history
ends on that day's anchor Sunday.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import week_anchor_of
from marketframe.operators import aggregates as agg
from marketframe.operators import continuity
from marketframe.operators import filters as flt
from marketframe.operators import joins
from marketframe.operators import ordering
from marketframe.operators import resample as rs
from marketframe.operators import windows as win
from marketframe.plans import backtest
from marketframe.plans import ingest as ing
from marketframe.plans import liquidity
from marketframe.plans import maintenance as mt
from marketframe.plans import ranking as rk
from marketframe.plans.store import MarketStore
from marketframe.session import checkpoint_root
from marketframe.sources import klines as kl
from marketframe.sources import listings as ls
from marketframe.sources import tables as tb

QUOTE = "BTC"
TIMEFRAME = "1d"
HISTORY_WEEKS = 28


def _tables(spark: SparkSession, folder: str) -> tb.MarketTables:
    return tb.read_tables(spark, folder, strict=False)


def newest_daily_day(bars: DataFrame) -> dt.date:
    """Day of the newest stored daily bar: the default ``as_of`` of the reports.

    The day is taken in the (UTC) session, not from a collected timestamp,
    which Python would turn into the local time of the machine.
    """
    newest = flt.filter_timeframe(bars, "1d").agg(F.to_date(F.max("open_time"))).first()[0]
    if newest is None:
        raise ValueError("no daily bars stored")
    return newest


def _as_of(t: tb.MarketTables, as_of):
    return newest_daily_day(t.ohlcv) if as_of is None else as_of


# Universes, closes and coverage.

def avg_daily_volume(spark, folder, since=agg.VOLUME_SINCE):
    t = _tables(spark, folder)
    names = t.market_pairs.select(F.col("id").alias("market_pair_id"), "symbol")
    return (agg.avg_daily_volume(t.ohlcv, since).join(names, "market_pair_id")
            .select("market_pair_id", "symbol", "n_bars", "avg_daily_volume"))


def _with_symbol(stats: DataFrame, pairs: DataFrame, *cols) -> DataFrame:
    names = pairs.select(F.col("id").alias("market_pair_id"), "symbol")
    return stats.join(names, "market_pair_id").select("market_pair_id", "symbol", *cols)


def bar_coverage(spark, folder, since=agg.COVERAGE_SINCE):
    t = _tables(spark, folder)
    return _with_symbol(agg.bar_coverage(t.ohlcv, since), t.market_pairs, "bar_count")


def approx_bar_coverage(spark, folder, since=agg.COVERAGE_SINCE):
    t = _tables(spark, folder)
    return _with_symbol(agg.approx_bar_coverage(t.ohlcv, since), t.market_pairs,
                        "approx_bar_count")


def covered_pairs(spark, folder, since=agg.COVERAGE_SINCE, min_bars=330):
    t = _tables(spark, folder)
    return _with_symbol(agg.covered_pairs(t.ohlcv, since, min_bars), t.market_pairs, "bar_count")


def covered_pairs_trailing(spark, folder, as_of=None, days=365, min_bars=365):
    t = _tables(spark, folder)
    cov = agg.covered_pairs_trailing(t.ohlcv, _as_of(t, as_of), days, min_bars)
    return _with_symbol(cov, t.market_pairs, "bar_count")


def top_volume_pairs(spark, folder, k=50, since=agg.VOLUME_SINCE):
    t = _tables(spark, folder)
    return rk.top_volume_pairs(t.ohlcv, t.market_pairs, k, since)


def liquid_universe_weekly(spark, folder, min_bars=330, k=50):
    t = _tables(spark, folder)
    return rk.liquid_universe(t.ohlcv, t.market_pairs, "weekly", min_bars=min_bars, k=k)


def liquid_universe_trailing(spark, folder, as_of=None, days=365, min_bars=365, k=50):
    t = _tables(spark, folder)
    return rk.liquid_universe(t.ohlcv, t.market_pairs, "trailing", _as_of(t, as_of),
                              min_bars=min_bars, k=k, trailing_days=days)


def liquid_universe_any_history(spark, folder, k=50):
    t = _tables(spark, folder)
    return (rk.liquid_universe(t.ohlcv, t.market_pairs, "any_history", k=k)
            .drop("bar_count"))


def _closes(spark, folder, variant, as_of, days):
    t = _tables(spark, folder)
    return rk.universe_closes(t.ohlcv, t.market_pairs, variant, _as_of(t, as_of), days)


def universe_closes_weekly(spark, folder, as_of=None, days=75):
    return _closes(spark, folder, "weekly", as_of, days)


def universe_closes_trailing(spark, folder, as_of=None, days=75):
    return _closes(spark, folder, "trailing", as_of, days)


def universe_closes_any_history(spark, folder, as_of=None, days=75):
    return _closes(spark, folder, "any_history", as_of, days)


def collect_series(spark, folder, as_of=None, days=75):
    return agg.collect_series(_closes(spark, folder, "weekly", as_of, days), "desc")


def distinct_symbols(spark, folder, as_of=None, days=75):
    return agg.distinct_symbols(_closes(spark, folder, "weekly", as_of, days))


# Rankings and fits.

def momentum_ranking(spark, folder, as_of=None, min_bars=330, k=50, days=75, trim=14):
    t = _tables(spark, folder)
    return rk.momentum_ranking(t.ohlcv, t.market_pairs, _as_of(t, as_of), "weekly", min_bars, k,
                               days, trim, "desc")


def momentum_ranking_asc(spark, folder, as_of=None, min_bars=330, k=50, days=75, trim=14):
    t = _tables(spark, folder)
    return rk.momentum_ranking(t.ohlcv, t.market_pairs, _as_of(t, as_of), "weekly", min_bars, k,
                               days, trim, "asc")


def momentum_ranking_trailing(spark, folder, as_of=None, min_bars=365, k=50, days=75, trim=14):
    t = _tables(spark, folder)
    return rk.momentum_ranking(t.ohlcv, t.market_pairs, _as_of(t, as_of), "trailing", min_bars, k,
                               days, trim, "desc")


def momentum_ranking_any_history(spark, folder, as_of=None, k=50, days=75, trim=14):
    t = _tables(spark, folder)
    return rk.momentum_ranking(t.ohlcv, t.market_pairs, _as_of(t, as_of), "any_history", None, k,
                               days, trim, "desc")


def momentum_diagnostics(spark, folder, as_of=None, min_bars=365, k=50, days=75, trim=14):
    t = _tables(spark, folder)
    return rk.momentum_diagnostics(t.ohlcv, t.market_pairs, _as_of(t, as_of), "trailing",
                                   min_bars, k, days, trim)


def momentum_scores_all_pairs(spark, folder, as_of=None, days=75, trim=14):
    t = _tables(spark, folder)
    return rk.momentum_scores_all_pairs(t.ohlcv, t.market_pairs, _as_of(t, as_of), days, trim)


def weekly_momentum_history(spark, folder, last_anchor=None, weeks=HISTORY_WEEKS):
    t = _tables(spark, folder)
    last = week_anchor_of(_as_of(t, last_anchor) if last_anchor is None else
                          dt.date.fromisoformat(str(last_anchor)[:10]))
    first = last - dt.timedelta(weeks=weeks)
    return rk.weekly_momentum_history(t.ohlcv, t.market_pairs, first, last)


def ranking_with_trade_links(spark, folder, as_of=None, template=rk.TRADE_LINK_TEMPLATE):
    t = _tables(spark, folder)
    return rk.ranking_with_trade_links(t.ohlcv, t.market_pairs, _as_of(t, as_of), template)


def log_price_series(spark, folder, market_pair_id=1, as_of=None, days=75, trim=14):
    t = _tables(spark, folder)
    return rk.pair_log_series(t.ohlcv, market_pair_id, _as_of(t, as_of), days, trim)


def trend_fit(spark, folder, start="2023-01-01", end="2023-12-31"):
    t = _tables(spark, folder)
    return rk.trend_fit_by_period(t.ohlcv, start, end)


# Lookups over bars and pairs.

def pairs_by_quote(spark, folder, quote=QUOTE):
    t = _tables(spark, folder)
    return joins.pairs_by_quote(t.market_pairs, t.cryptocurrencies, quote)


def bars_with_symbol(spark, folder):
    t = _tables(spark, folder)
    return joins.bars_with_symbol(t.ohlcv, t.market_pairs)


def bars_for_base(spark, folder, base="ETH"):
    t = _tables(spark, folder)
    return joins.bars_for_base(t.ohlcv, t.market_pairs, t.cryptocurrencies, base)


def bars_for_quote(spark, folder, quote=QUOTE):
    t = _tables(spark, folder)
    return joins.bars_for_quote(t.ohlcv, t.market_pairs, t.cryptocurrencies, quote)


def _quote_bars(t: tb.MarketTables, quote: str) -> DataFrame:
    return joins.quote_bars(t.ohlcv, t.market_pairs, t.cryptocurrencies, quote)


def latest_open_time(spark, folder, quote=QUOTE):
    t = _tables(spark, folder)
    return (agg.latest_open_time(_quote_bars(t, quote))
            .select(F.lit(quote).alias("quote"), "latest_open_time"))


def bars_at_latest_time(spark, folder, quote=QUOTE, timeframe=TIMEFRAME):
    t = _tables(spark, folder)
    hits = joins.bars_at_latest_time(_quote_bars(t, quote), timeframe)
    names = t.market_pairs.select(F.col("id").alias("market_pair_id"), "symbol")
    return hits.join(names, "market_pair_id").select("id", "market_pair_id", "symbol", "open_time")


def lagging_pairs(spark, folder, quote=QUOTE, timeframe=TIMEFRAME):
    t = _tables(spark, folder)
    lag = agg.lagging_pairs(_quote_bars(t, quote), timeframe)
    return _with_symbol(lag, t.market_pairs, "last_open_time", "days_behind")


def plan_incremental_fetch(spark, folder, quote=QUOTE, timeframe=TIMEFRAME):
    return ing.plan_incremental_fetch(_tables(spark, folder), timeframe, quote, "pair")


def plan_incremental_fetch_global(spark, folder, quote=QUOTE, timeframe=TIMEFRAME):
    return ing.plan_incremental_fetch(_tables(spark, folder), timeframe, quote, "global")


def duplicate_bar_report(spark, folder):
    return agg.duplicate_bar_report(_tables(spark, folder).ohlcv)


def latest_bars(spark, folder, timeframe=TIMEFRAME, n=1000):
    return win.latest_bars(_tables(spark, folder).ohlcv, timeframe, n)


def bars_in_range(spark, folder, symbol="ETHBTC", timeframe="1h", start_ms=1672531200000,
                  end_ms=1704067199999):
    t = _tables(spark, folder)
    return flt.bars_in_range(t.ohlcv, t.market_pairs, symbol, start_ms, end_ms, timeframe)


def bad_price_bars(spark, folder):
    return agg.bad_price_bars(_tables(spark, folder).ohlcv)


def scan_bars(spark, folder):
    return tb.scan_bars(spark, f"{folder}/ohlcv.parquet")


# Rollups.

def number_bars_in_day(spark, folder):
    return win.number_bars_in_day(_tables(spark, folder).ohlcv)


def daily_endpoint_rollup(spark, folder):
    return rs.daily_endpoint_rollup(_tables(spark, folder).ohlcv)


def resample_4h_to_1d(spark, folder):
    return rs.resample_bars(_tables(spark, folder).ohlcv, "4h", "1d")


def resample_1d_to_1w(spark, folder):
    return rs.resample_bars(_tables(spark, folder).ohlcv, "1d", "1w")


def resample_1d_to_1mo(spark, folder):
    return rs.resample_bars(_tables(spark, folder).ohlcv, "1d", "1M")


def resample_1m_to_1h(spark, folder):
    return rs.resample_bars(_tables(spark, folder).ohlcv, "1m", "1h")


# Landed payloads.

def _responses(spark, folder):
    return tb.read_payload(spark, folder, "kline_responses")


def _listings(spark, folder):
    return tb.read_payload(spark, folder, "exchange_listings")


def read_exchange_info(spark, folder):
    return ls.read_exchange_info(_listings(spark, folder))


def read_kline_pages(spark, folder):
    return kl.read_kline_pages(_responses(spark, folder))


def split_failed_responses(spark, folder):
    _, rejects = kl.split_failed_responses(_responses(spark, folder))
    return rejects


def klines_to_bars(spark, folder):
    t = _tables(spark, folder)
    return kl.klines_to_bars(_responses(spark, folder), t.market_pairs)


def klines_to_float_bars(spark, folder):
    return kl.klines_to_float_bars(_responses(spark, folder))


def stitch_pages(spark, folder):
    return kl.stitch_pages(_responses(spark, folder))


def ingest_counts(spark, folder):
    return kl.ingest_counts(_responses(spark, folder))


def currency_symbols(spark, folder, exchange_id=1, quotes=ing.QUOTES):
    return ls.currency_symbols(ls.kept_entries(_listings(spark, folder), exchange_id, quotes))


def missing_currencies(spark, folder, exchange_id=1, quotes=ing.QUOTES):
    t = _tables(spark, folder)
    symbols = ls.currency_symbols(ls.kept_entries(_listings(spark, folder), exchange_id, quotes))
    return joins.missing_currencies(symbols, t.cryptocurrencies)


def newest_listing_time(listings: DataFrame, exchange_id: int = 1):
    """Fetch time of the exchange's newest listing: the default load time of listing loads."""
    return (listings.where(F.col("exchange_id") == exchange_id)
            .agg(F.max("fetched_at")).first()[0])


def upsert_currencies(spark, folder, exchange_id=1, quotes=ing.QUOTES, load_time=None):
    t = _tables(spark, folder)
    listings = _listings(spark, folder)
    if load_time is None:
        load_time = newest_listing_time(listings, exchange_id)
    entries = ls.kept_entries(listings, exchange_id, quotes)
    return ing.upsert_currencies(t.cryptocurrencies, entries, load_time)


def check_constraints(spark, folder, location=None):
    """Write the violations table of the stored tables to ``location`` and return it.

    Without ``location`` the table goes to a fresh folder under the session's
    checkpoint directory.
    """
    t = _tables(spark, folder)
    store = MarketStore(spark, location or fresh_location(spark, "check_constraints"))
    return mt.write_violations(store, t)


def fresh_location(spark: SparkSession, job: str) -> str:
    """A new folder for one job's output under the shared ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark).rstrip('/')}/marketframe/{job}/{uuid.uuid4().hex}"


def update_conflicts(spark, folder, quote=QUOTE, timeframe=TIMEFRAME):
    """Finished bars in the landed responses whose key is stored with other prices or volume.

    Loads keep the stored copy; this report lists what they kept it over.
    """
    t = _tables(spark, folder)
    eligible = ing.eligible_update_bars(_responses(spark, folder), t, quote, timeframe)
    return ing.conflicting_copies(eligible, t.ohlcv)


def concat_pages(spark, folder):
    """Finished klines of the first and second landed batch of responses in one feed."""
    batches = {"first": "kline_responses", "second": "new_kline_responses"}
    return kl.concat_pages({name: tb.read_payload(spark, folder, table) for name, table in batches.items()})


def plan_gap_fetch(spark, folder):
    """Holes inside stored histories, as requests for an outside fetcher."""
    t = _tables(spark, folder)
    return continuity.missing_stretches(t.ohlcv, t.market_pairs)


def reconcile_timeframes(spark, folder):
    """Daily, weekly and monthly bars that disagree with the finer bars they span."""
    return continuity.reconcile_timeframes(_tables(spark, folder).ohlcv)


def momentum_backtest(spark, folder, first_anchor="2023-01-01", last_anchor="2024-01-07"):
    """Returns of the weekly ranking's buckets over the week after each Sunday."""
    t = _tables(spark, folder)
    return backtest.momentum_backtest(t.ohlcv, t.market_pairs, first_anchor, last_anchor)


def export_ordered_closes(spark, folder, location=None):
    """Write every stored daily close by symbol, newest first, to files in that order; return them.

    Without ``location`` the files go to a fresh folder under the session's checkpoint directory.
    """
    t = _tables(spark, folder)
    names = t.market_pairs.select(F.col("id").alias("market_pair_id"), "symbol")
    closes = (flt.filter_timeframe(t.ohlcv, TIMEFRAME).join(names, "market_pair_id")
              .select("symbol", "market_pair_id", "id", "open_time", "close_price"))
    return ordering.write_in_order(ordering.order_series(closes), fresh_location(spark, "sorted_closes"),
                                   location or fresh_location(spark, "export_ordered_closes"))


def asset_liquidity(spark, folder):
    """All assets by mean daily volume in BTC over all their quotes and exchanges."""
    t = _tables(spark, folder)
    return liquidity.asset_liquidity(t.ohlcv, t.market_pairs, t.cryptocurrencies)


def order_scores(spark, folder, location=None, first_anchor="2017-10-01", last_anchor="2024-01-14"):
    """Write every pair's score of every week, lowest first, to files in that order; return them.

    Without ``location`` the files go to a fresh folder under the session's checkpoint directory.
    """
    t = _tables(spark, folder)
    scores = rk.weekly_scores_all_pairs(t.ohlcv, t.market_pairs, first_anchor, last_anchor)
    return ordering.write_in_order(ordering.order_scores(scores, within=["anchor"]), fresh_location(spark, "sorted_scores"),
                                   location or fresh_location(spark, "order_scores"))
