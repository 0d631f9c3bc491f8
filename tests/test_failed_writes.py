"""Loads interrupted at either write, and payloads that cannot be stored or are not what they seem.

The rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from builders import LOAD, kline, listing, response, responses
from marketframe.plans import ingest as ing
from marketframe.plans import maintenance as mt
from marketframe.sources import klines as kl
from marketframe.sources import listings as ls
from test_loads import D, seeded_store


def history(spark):
    return responses(spark, [response(1, "BBBBTC", [kline(d, "5") for d in D[:6]])])


@pytest.mark.parametrize("broken", ["bars", "summary"])
def test_backfill_retries_after_a_failed_write(spark, scratch, monkeypatch, broken):
    store = seeded_store(spark, f"{scratch}/store")
    mt.clear_bars(store)

    def fail(*_):
        raise OSError("disk gone")

    with monkeypatch.context() as m:
        if broken == "bars":
            m.setattr(store, "path", lambda name, path=store.path: fail() if name == "ohlcv" and claimed else path(name))
            claimed = []
            write = store._write_summary
            m.setattr(store, "_write_summary", lambda *a: (write(*a), claimed.append(1)))
        else:
            m.setattr(store, "record_bars", fail)
        with pytest.raises(OSError):
            ing.backfill_bars(store, history(spark), load_time=LOAD)
    ing.backfill_bars(store, history(spark), load_time=LOAD)
    stored = store.read("ohlcv")
    assert stored.count() == stored.select("open_time").distinct().count() == stored.select("id").distinct().count() == 5
    assert ing.backfill_bars(store, history(spark), load_time=LOAD).count() == 0
    more = responses(spark, [response(2, "BBBBTC", [kline(d, "5") for d in D[4:8]])])
    assert ing.incremental_update(store, more, load_time=LOAD).count() == 2
    assert store.read("ohlcv").select("id").distinct().count() == 7


def test_bars_that_cannot_be_stored_are_logged_once(spark, scratch):
    store = seeded_store(spark, f"{scratch}/store")
    bad = responses(spark, [response(7, "AAABTC", [["soon", *kline(D[5], "1")[1:]], kline(D[6], "9" * 30), kline(D[7], "3"), kline(D[8], "3")])])
    assert [r.open_time for r in ing.append_bars(store, bad, LOAD).collect()] == [dt.datetime(2024, 1, 8)]
    assert ing.append_bars(store, bad, LOAD).count() == 0
    assert sorted(r.position for r in store.read_log("bar_rejects", ing.BAR_REJECTS_SCHEMA).collect()) == [0, 1]


def test_clear_works_under_dynamic_overwrite_and_keeps_columns(spark, scratch):
    store = seeded_store(spark, f"{scratch}/store")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        mt.clear_bars(store)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    plain = spark.read.parquet(store.path("ohlcv"))
    assert plain.count() == 0 and "close_price" in plain.columns


def test_payload_text_is_kept_exactly(spark):
    rows = [response(1, "A", None, body='[[1.10, 12345678901234567890, "2.50"]]'), response(2, "A", None, body='[[1,"a"]] <html>'),
            response(3, "A", None, body="[1,2]"), response(4, "A", None, body="[]"),
            response(5, "A", None, body=r' [["a,4,b", "c\",1.50,\\", 1.50, 1E3]] ')]
    good, rejects = kl.split_failed_responses(responses(spark, rows))
    assert {r.response_id: r.klines for r in good.collect()} == {1: [["1.10", "12345678901234567890", "2.50"]], 3: [], 4: [],
                                                                 5: [["a,4,b", 'c",1.50,\\', "1.50", "1E3"]]}
    assert [(r.response_id, r.reason) for r in rejects.collect()] == [(2, "body")]


def test_currencies_of_a_repeated_symbol_all_count(spark):
    rows = listing(spark, [(1, 1, LOAD, [("XYZ", "X", "EUR"), ("XYZ", "Q", "BTC")])])
    assert {r.symbol for r in ls.currency_symbols(ls.kept_entries(rows)).collect()} == {"Q", "BTC"}
