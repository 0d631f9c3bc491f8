"""Loads into the stored tables: trading pairs from a listing, bars from landed responses.

Every load is idempotent: new rows are found by anti-joins against what is
stored (currencies by symbol, pairs by exchange and symbol, bars by pair,
timeframe and open time), staged once, then appended. Running a load again
with the same inputs appends nothing, and a failed append can simply be
retried. Loads do not reproduce data loss of a paging client: the earliest
bar of a paging run is stored once, re-delivered responses add nothing, and
a pair that fell behind catches up on its own.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe import schemas
from marketframe.operators import joins
from marketframe.plans.store import MarketStore
from marketframe.sources import klines as kl
from marketframe.sources import listings as ls

QUOTES = ("USDT", "BTC")
OUTPUT_BAR_COLUMNS = schemas.BAR_COLUMNS


def _load_time(load_time) -> Column:
    if load_time is None:
        return F.current_timestamp()
    return F.lit(load_time).cast("timestamp")


def apply_defaults(df: DataFrame, table: str, load_time=None) -> DataFrame:
    """Fill the columns a loader leaves to the table's defaults.

    Dimension rows become active with both audit times at the load time; a
    bar gets its load time as ``created_at``. Columns already present win.
    """
    t = _load_time(load_time)
    if table == "ohlcv":
        defaults = {"created_at": t}
    else:
        defaults = {"is_active": F.lit(True), "created_at": t, "updated_at": t}
    missing = {c: v for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing).select(*schemas.STORED_TABLES[table].fieldNames())


def next_dimension_ids(new: DataFrame, existing: DataFrame, order: list[Column]) -> Column:
    """Surrogate keys for new dimension rows: the current max id plus 1, 2, … in ``order``.

    The numbering window covers the new rows of one listing, whose size is
    bounded by that single listing row; the max id is a scalar subquery.
    """
    start = F.coalesce(existing.agg(F.max("id")).scalar(), F.lit(0))
    return start + F.row_number().over(Window.orderBy(*order))


def next_fact_ids(existing: DataFrame) -> Column:
    """Unique ids for new bars above every id in ``existing`` (bars or a bar summary).

    ``monotonically_increasing_id`` numbers rows within each task, so no
    single task sees all new bars; ids are fixed once the batch is staged.
    """
    top = "max_id" if "max_id" in existing.columns else "id"
    start = F.coalesce(existing.agg(F.max(top)).scalar(), F.lit(0))
    return start + 1 + F.monotonically_increasing_id()


def assign_ids(new: DataFrame, existing: DataFrame, order_by: list[Column] | None = None) -> DataFrame:
    """Give new rows surrogate ``id`` keys above every id in ``existing``.

    With ``order_by`` (dimension rows of one listing) the ids are dense:
    max + 1, 2, … in that order. Without it (bars) they are unique but not
    dense, assigned per task without a global sort.
    """
    ids = next_fact_ids(existing) if order_by is None else next_dimension_ids(new, existing, order_by)
    return new.withColumn("id", ids.cast("bigint"))


VALUE_COLUMNS = kl.VALUE_COLUMNS


def plan_incremental_fetch(tables, timeframe: str = "1d", quote: str = "BTC",
                           scope: str = "pair") -> DataFrame:
    """Work table for an outside fetcher: per pair of ``quote``, where its next request starts.

    ``scope='pair'`` plans every pair from its own last bar, so laggards
    catch up; ``scope='global'`` keeps only pairs level with the newest bar
    of the whole quote asset over all timeframes.
    Columns: ``market_pair_id, symbol, timeframe, last_open_time, next_start_ms``.
    """
    from marketframe.functions.columns import next_start_ms
    from marketframe.operators import aggregates as agg

    bars = joins.quote_bars(tables.ohlcv, tables.market_pairs, tables.cryptocurrencies, quote)
    last = agg.last_entries(bars, timeframe, scope)
    names = tables.market_pairs.select(F.col("id").alias("market_pair_id"), "symbol")
    return (last.join(names, "market_pair_id")
            .select("market_pair_id", "symbol", F.lit(timeframe).alias("timeframe"),
                    "last_open_time",
                    next_start_ms("last_open_time", timeframe).alias("next_start_ms")))


def upsert_currencies(currencies: DataFrame, entries: DataFrame, load_time=None) -> DataFrame:
    """New currency rows for listed symbols the table does not know, ids by first sight."""
    symbols = ls.currency_symbols(entries)
    missing = joins.missing_currencies(symbols, currencies)
    rows = missing.select(
        next_dimension_ids(missing, currencies, [F.col("first_seen")]).cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("name"), "symbol")
    return apply_defaults(rows, "cryptocurrencies", load_time)


def register_pairs(pairs: DataFrame, entries: DataFrame, currencies: DataFrame,
                   exchange_id: int = 1, load_time=None) -> DataFrame:
    """New pair rows for entries whose symbol has no pair on the exchange, ids in listing order.

    Currency symbols resolve to their lowest id; ``currencies`` must already
    hold the entries' currencies.
    """
    on_exchange = pairs.where(F.col("exchange_id") == F.lit(exchange_id)).select("symbol")
    new = entries.join(on_exchange, "symbol", "left_anti")
    ids = currencies.groupBy("symbol").agg(F.min("id").alias("cid"))
    base = ids.select(F.col("symbol").alias("base_asset"), F.col("cid").alias("base_currency_id"))
    quote = ids.select(F.col("symbol").alias("quote_asset"), F.col("cid").alias("quote_currency_id"))
    resolved = new.join(base, "base_asset").join(quote, "quote_asset")
    rows = resolved.select(
        next_dimension_ids(resolved, pairs, [F.col("position")]).cast("bigint").alias("id"),
        "base_currency_id", "quote_currency_id", "symbol",
        F.lit(exchange_id).cast("bigint").alias("exchange_id"))
    return apply_defaults(rows, "market_pairs", load_time)


def upsert_currency_rows(store: MarketStore, listings: DataFrame, exchange_id: int = 1,
                         quotes: Iterable[str] = QUOTES, load_time=None) -> DataFrame:
    """Append the currencies of the exchange's newest listing that are not stored yet."""
    entries = ls.kept_entries(listings, exchange_id, quotes)
    new = store.stage(upsert_currencies(store.read("cryptocurrencies"), entries, load_time),
                      "cryptocurrencies")
    store.append(new, "cryptocurrencies")
    return new


@dataclass
class PairLoad:
    currencies: DataFrame
    pairs: DataFrame
    quarantined: DataFrame


def load_trading_pairs(store: MarketStore, listings: DataFrame, exchange_id: int = 1,
                       quotes: Iterable[str] = QUOTES, load_time=None) -> PairLoad:
    """Register new currencies and pairs of the exchange's newest listing.

    Entries with a null field go to the ``listing_quarantine`` log; a symbol
    listed twice counts once at its first position; only quotes in
    ``quotes`` are kept. Both batches are staged before anything is
    appended, so the pairs are resolved against the currencies of this load.
    """
    entries = ls.newest_listing(listings, exchange_id)
    complete, quarantined = ls.split_null_entries(entries)
    kept = ls.first_occurrences(complete).where(F.col("quote_asset").isin(list(quotes)))
    kept = store.stage(kept, "listing_entries")
    append_unlogged(store, quarantined, "listing_quarantine", ["listing_id", "position"])
    new_cur, new_pairs = register_entries(store, kept, exchange_id, load_time)
    return PairLoad(new_cur, new_pairs, quarantined)


def register_entries(store: MarketStore, entries: DataFrame, exchange_id: int, load_time=None) -> tuple[DataFrame, DataFrame]:
    """Append the currencies and pairs of staged listing entries that are not stored yet; return both."""
    existing = store.tables()
    new_cur = store.stage(upsert_currencies(existing.cryptocurrencies, entries, load_time), "cryptocurrencies")
    all_cur = existing.cryptocurrencies.select("id", "symbol").unionByName(new_cur.select("id", "symbol"))
    new_pairs = store.stage(register_pairs(existing.market_pairs, entries, all_cur, exchange_id, load_time), "market_pairs")
    store.append(new_cur, "cryptocurrencies")
    store.append(new_pairs, "market_pairs")
    return new_cur, new_pairs


def decoded_bars(responses: DataFrame, pairs: DataFrame, timeframe: str | None = None) -> DataFrame:
    """Finished bars of good responses, one per pair, timeframe and open time.

    Copies of a bar collapse first (latest fetch, then higher response id
    wins); the bar then goes to every pair whose symbol equals the response
    symbol. Re-delivered responses are identical, so they are absorbed by the
    same collapse without a separate shuffle of the raw bodies.
    """
    finished = kl.finished_klines(responses, timeframe).where(kl.usable_bar())
    merged = kl.collapse_copies(finished, ["symbol", "timeframe", "open_time"])
    ids = pairs.select(F.col("id").alias("market_pair_id"), "symbol")
    return merged.join(ids, "symbol").select(*OUTPUT_BAR_COLUMNS)


def not_stored(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Bars whose (pair, timeframe, open time) is not in the stored table.

    A month-partitioned table is read only for the months the bars open in. Their
    list is taken from ``bars``, which should be a written table; it grows with
    the calendar, not with the number of bars.
    """
    keys = in_months_of(bars, stored).select(*schemas.BAR_KEY)
    return bars.join(keys, schemas.BAR_KEY, "left_anti")


def in_months_of(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored bars of the months that ``bars`` open in; all of them if the table has no months."""
    if schemas.OPEN_MONTH not in stored.columns:
        return stored
    months = bars.select(F.trunc(F.col("open_time"), "month").alias("m")).distinct().collect()
    return stored.where(F.col(schemas.OPEN_MONTH).isin([r.m for r in months if r.m is not None]))


def pairs_with_bars(stored: DataFrame, timeframe: str) -> DataFrame:
    """Pair ids holding at least one stored bar of ``timeframe`` (from bars or a bar summary)."""
    held = F.col("last_open_time" if "last_open_time" in stored.columns else "open_time").isNotNull()
    return (stored.where((F.col("timeframe") == F.lit(timeframe)) & held)
            .select("market_pair_id").distinct())


def quote_pair_ids(pairs: DataFrame, currencies: DataFrame, quote: str) -> DataFrame:
    return joins.pairs_by_quote(pairs, currencies, quote).select("id", "symbol")


def backfill_candidates(responses: DataFrame, tables, quote: str = "BTC",
                        timeframe: str = "1d", summary: DataFrame | None = None) -> DataFrame:
    """Bars for pairs of ``quote`` that hold no stored bar of ``timeframe`` yet.

    ``summary`` (a bar summary) answers which pairs hold bars without
    scanning the bar table.
    """
    quoted = quote_pair_ids(tables.market_pairs, tables.cryptocurrencies, quote)
    have = pairs_with_bars(tables.ohlcv if summary is None else summary, timeframe)
    empty = quoted.join(have.withColumnRenamed("market_pair_id", "id"), "id", "left_anti")
    return decoded_bars(responses, empty, timeframe)


def eligible_update_bars(responses: DataFrame, tables, quote: str = "BTC",
                         timeframe: str = "1d", summary: DataFrame | None = None) -> DataFrame:
    """Decoded bars of ``quote`` pairs that already hold bars of ``timeframe``, stored or not."""
    quoted = quote_pair_ids(tables.market_pairs, tables.cryptocurrencies, quote)
    have = pairs_with_bars(tables.ohlcv if summary is None else summary, timeframe)
    active = quoted.join(have.withColumnRenamed("market_pair_id", "id"), "id", "left_semi")
    return decoded_bars(responses, active, timeframe)


def update_candidates(responses: DataFrame, tables, quote: str = "BTC",
                      timeframe: str = "1d", summary: DataFrame | None = None) -> DataFrame:
    """Bars not yet stored for pairs of ``quote`` that already hold bars of ``timeframe``.

    Each pair is topped up on its own, so a pair that fell behind catches up.
    """
    return not_stored(eligible_update_bars(responses, tables, quote, timeframe, summary),
                      tables.ohlcv)


def conflicting_copies(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming bars whose key is stored with other prices or volume, with the stored values.

    Loads never overwrite a stored bar; this report makes a later, differing
    copy visible instead of dropping it silently. The stored side is cut to
    the incoming months, like the stored-bar check.
    """
    cols = [*schemas.BAR_KEY, *VALUE_COLUMNS]
    s = in_months_of(bars, stored).select(*schemas.BAR_KEY, *[F.col(c).alias(f"stored_{c}") for c in VALUE_COLUMNS])
    differs = F.lit(False)
    for c in VALUE_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"stored_{c}"))
    return (bars.select(*cols).join(s, schemas.BAR_KEY).where(differs)
            .dropDuplicates(schemas.BAR_KEY))


def append_candidates(responses: DataFrame, tables) -> DataFrame:
    """Every finished bar of any pair, quote and timeframe not yet stored."""
    return not_stored(decoded_bars(responses, tables.market_pairs), tables.ohlcv)


def with_ids(store: MarketStore, bars: DataFrame, load_time=None) -> DataFrame:
    """New bars as table rows, with ids above all given out and a load time; write them before any use."""
    ids = next_fact_ids(store.bar_summary()).alias("id")
    return apply_defaults(bars.select(ids, *OUTPUT_BAR_COLUMNS), "ohlcv", load_time)


def write_bars(store: MarketStore, bars: DataFrame, job: str, load_time=None) -> DataFrame:
    """Give new bars ids and a load time, stage them, append them; return the staged rows."""
    staged = store.stage(with_ids(store, bars, load_time), job)
    store.append(staged, "ohlcv")
    return staged


REJECTS_SCHEMA = ("response_id bigint, symbol string, timeframe string, page_no int, status int, "
                  "fetched_at timestamp, reason string")
BAR_REJECTS_SCHEMA = "response_id bigint, symbol string, timeframe string, position bigint"


def append_unlogged(store: MarketStore, rows: DataFrame, name: str, key: list[str], schema=None) -> None:
    """Append rows to a log, leaving out those whose ``key`` it already holds (null keys included)."""
    try:
        logged = store.read_log(name, schema or rows.schema).select(*[F.col(c).alias(f"logged_{c}") for c in key])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"logged_{c}")) for c in key])
        rows = rows.join(logged, same, "left_anti")
    except AnalysisException:
        pass  # nothing logged yet
    store.append_log(rows, name)


def land(store: MarketStore, responses: DataFrame) -> DataFrame:
    """Parse responses once into written landed klines, and log what cannot be stored, each reject once.

    Responses that yield no bars go to ``response_rejects``, and finished klines
    without a usable time, price or volume to ``bar_rejects``.
    """
    landed = store.stage(kl.landed_klines(responses), "landed")
    append_unlogged(store, kl.rejected_responses(landed), "response_rejects", ["response_id"], REJECTS_SCHEMA)
    key = ["response_id", "position"]
    bad = kl.finished_klines(landed).where(~kl.usable_bar()).select("response_id", "symbol", "timeframe", "position").dropDuplicates(key)
    append_unlogged(store, bad, "bar_rejects", key, BAR_REJECTS_SCHEMA)
    return landed


def backfill_bars(store: MarketStore, responses: DataFrame, quote: str = "BTC",
                  timeframe: str = "1d", load_time=None) -> DataFrame:
    """Load the landed history of every ``quote`` pair without stored bars of ``timeframe``."""
    responses = land(store, responses)
    tables = store.tables()
    bars = store.stage(backfill_candidates(responses, tables, quote, timeframe, store.bar_summary()),
                       "backfill_candidates")
    new = write_bars(store, not_stored(bars, tables.ohlcv), "backfill", load_time)
    store.record_bars(bars)
    return new


def incremental_update(store: MarketStore, responses: DataFrame, quote: str = "BTC",
                       timeframe: str = "1d", load_time=None,
                       report_conflicts: bool = True) -> DataFrame:
    """Top up stored ``quote`` bars of ``timeframe`` with finished bars not yet stored.

    With ``report_conflicts``, incoming bars that differ from the stored copy
    of their key go to the ``bar_conflicts`` log; the stored copy is kept.
    """
    responses = land(store, responses)
    t = store.tables()
    eligible = store.stage(eligible_update_bars(responses, t, quote, timeframe,
                                                store.bar_summary()), "update_candidates")
    if report_conflicts:
        append_unlogged(store, conflicting_copies(eligible, t.ohlcv), "bar_conflicts", [*schemas.BAR_KEY, *VALUE_COLUMNS])
    return write_bars(store, not_stored(eligible, t.ohlcv), "update", load_time)


def append_bars(store: MarketStore, responses: DataFrame, load_time=None) -> DataFrame:
    """Append every finished bar of any pair and timeframe that the bar table does not hold."""
    responses = land(store, responses)
    tables = store.tables()
    bars = store.stage(decoded_bars(responses, tables.market_pairs), "append_candidates")
    return write_bars(store, not_stored(bars, tables.ohlcv), "append", load_time)


def seed_exchange(store: MarketStore, exchanges: DataFrame, exchange_id: int = 1) -> DataFrame:
    """Copy the exchange row the loaders refer to, unless it is stored already."""
    row = exchanges.where(F.col("id") == F.lit(exchange_id))
    new = store.stage(row.join(store.read("exchanges").select("id"), "id", "left_anti"), "exchanges")
    store.append(new, "exchanges")
    return new


def bootstrap(store: MarketStore, exchanges: DataFrame, listings: DataFrame,
              responses: DataFrame, exchange_id: int = 1, quote: str = "BTC",
              timeframe: str = "1d", load_time=None) -> DataFrame:
    """From an empty location to loaded tables; a second run with the same inputs changes nothing.

    Creates the tables, seeds the exchange, registers currencies and pairs
    from the exchange's newest listing and backfills bars of the ``quote``
    pairs without stored bars. Returns the stored bars named by symbol.
    """
    from marketframe.plans.maintenance import create_tables

    create_tables(store)
    seed_exchange(store, exchanges, exchange_id)
    load_trading_pairs(store, listings, exchange_id, QUOTES, load_time)
    backfill_bars(store, responses, quote, timeframe, load_time)
    t = store.tables()
    names = t.market_pairs.select(F.col("id").alias("market_pair_id"), "symbol")
    return (t.ohlcv.join(names, "market_pair_id")
            .select("symbol", *[c for c in OUTPUT_BAR_COLUMNS if c != "market_pair_id"]))
