"""Table maintenance: create, clear, widen, dedupe, constraint checks and strict scans.

The dirty rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import LOAD, bar_row, bars, currencies, exchanges, pairs
from marketframe import schemas
from marketframe.plans import maintenance as mt
from marketframe.plans.store import MarketStore
from marketframe.sources.tables import MarketTables, SchemaMismatch, scan_bars


def test_create_is_repeatable_and_clear_keeps_schema(spark, scratch):
    store = MarketStore(spark, f"{scratch}/s")
    listing = mt.create_tables(store).collect()
    assert len(listing) == 32
    nullable = {(r.table_name, r.column_name) for r in listing if r.nullable}
    assert nullable == {("exchanges", "url"), ("cryptocurrencies", "name")}
    store.append(exchanges(spark), "exchanges")
    store.append(bars(spark, [bar_row(1, 1, dt.datetime(2024, 1, 1), 5)]), "ohlcv")
    mt.create_tables(store)
    assert store.read("exchanges").count() == 1 and store.read("ohlcv").count() == 1
    cleared = mt.clear_bars(store)
    assert cleared.count() == 0
    assert [(f.name, f.dataType) for f in cleared.schema] == [
        (f.name, f.dataType) for f in schemas.OHLCV]
    assert store.read("exchanges").count() == 1


def test_widen_decimals_reports_overflow(spark):
    narrow = ("id bigint, market_pair_id bigint, data_type string, timeframe string, "
              "open_price decimal(38,10), high_price decimal(38,10), low_price decimal(38,10), "
              "close_price decimal(38,10), volume decimal(38,10), open_time timestamp, "
              "close_time timestamp, created_at timestamp")
    t = dt.datetime(2024, 1, 1)
    big = Decimal("1" + "0" * 20)
    rows = [(1, 1, "OHLCV", "1d", Decimal(1), Decimal(1), Decimal(1), Decimal(1),
             Decimal("1.123456785"), t, t, t),
            (2, 1, "OHLCV", "1d", big, big, Decimal(1), Decimal(1), Decimal(1), t, t, t)]
    migrated, overflow = mt.widen_decimals(spark.createDataFrame(rows, narrow))
    got = migrated.collect()
    assert [r.id for r in got] == [1] and got[0].volume == Decimal("1.12345679")
    assert [r.id for r in overflow.collect()] == [2]
    again, _ = mt.widen_decimals(migrated)
    assert again.collect() == got


def test_dedupe_keeps_lowest_id_copy(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    rows = [bar_row(5, 1, t, 7), bar_row(2, 1, t, 9), bar_row(3, 2, t, 9), bar_row(4, 1, t, 1, "4h")]
    out = {(r.market_pair_id, r.timeframe): (r.id, r.close_price)
           for r in mt.dedupe_stored_bars(bars(spark, rows)).collect()}
    assert out == {(1, "1d"): (2, Decimal(9)), (2, "1d"): (3, Decimal(9)), (1, "4h"): (4, Decimal(1))}
    store = MarketStore(spark, f"{scratch}/s")
    mt.create_tables(store)
    store.append(bars(spark, rows), "ohlcv")
    first = sorted(r.id for r in mt.rewrite_deduped(store).collect())
    assert first == [2, 3, 4]
    assert sorted(r.id for r in mt.rewrite_deduped(store).collect()) == first


def test_check_constraints_finds_each_rule(spark):
    t = dt.datetime(2024, 1, 1)
    cur = currencies(spark, [(1, "BTC"), (2, "X" * 51), (2, "DUP")])
    prs = pairs(spark, [(1, 2, 1, "XBTC"), (2, 77, 1, "YBTC", 9)])
    rows = [bar_row(1, 1, t, 5), bar_row(2, 55, t, 5, "1D"), bar_row(3, 1, t, 5)]
    b = bars(spark, rows).withColumn("data_type", F.when(F.col("id") == 3, None)
                                     .otherwise(F.col("data_type")))
    v = {(r.table_name, r.rule, r.column_name, r.row_id)
         for r in mt.check_constraints(MarketTables(exchanges(spark), cur, prs, b)).collect()}
    assert v == {
        ("cryptocurrencies", "length", "symbol", 2),
        ("cryptocurrencies", "primary_key", "id", 2),
        ("market_pairs", "foreign_key", "base_currency_id", 2),
        ("market_pairs", "foreign_key", "exchange_id", 2),
        ("ohlcv", "enum", "timeframe", 2),
        ("ohlcv", "foreign_key", "market_pair_id", 2),
        ("ohlcv", "not_null", "data_type", 3),
    }
    rows = mt.check_constraints(MarketTables(exchanges(spark), cur, prs, b)).where(
        F.col("rule") == "primary_key").count()
    assert rows == 2


def test_scan_bars_fails_on_other_types(spark, scratch):
    path = f"{scratch}/ohlcv"
    bars(spark, [bar_row(1, 1, dt.datetime(2024, 1, 1), 5)]).withColumn(
        "volume", F.col("volume").cast("double")).write.parquet(path)
    with pytest.raises(SchemaMismatch):
        scan_bars(spark, path)


def test_scan_bars_keeps_timeframe_text(spark, scratch):
    store = MarketStore(spark, f"{scratch}/s")
    mt.create_tables(store)
    store.append(bars(spark, [bar_row(1, 1, dt.datetime(2024, 1, 1), 5)]), "ohlcv")
    got = scan_bars(spark, store.path("ohlcv")).collect()
    assert got[0].timeframe == "1d" and got[0].created_at == LOAD
