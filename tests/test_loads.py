"""Loads into a store: idempotence, per-pair catch-up, and stream equal to batch.

The listings, responses and stored rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import (LOAD, MS_DAY, bar_row, bars, currencies, exchanges, kline, listing, ms,
                      pairs, response, responses)
from marketframe import schemas
from marketframe.plans import ingest as ing
from marketframe.plans import maintenance as mt
from marketframe.plans.store import MarketStore
from marketframe.streaming.ingest import stream_ingest

D = [ms("2024-01-01") + i * MS_DAY for i in range(12)]


def seeded_store(spark, location):
    store = MarketStore(spark, location)
    mt.create_tables(store)
    store.append(exchanges(spark), "exchanges")
    store.append(currencies(spark, [(1, "BTC"), (2, "USDT"), (3, "AAA"), (4, "BBB"), (9, "AAA")]),
                 "cryptocurrencies")
    store.append(pairs(spark, [(1, 3, 1, "AAABTC"), (2, 4, 1, "BBBBTC"), (3, 3, 2, "AAAUSDT")]),
                 "market_pairs")
    # AAABTC is stored up to Jan 5, BBBBTC only up to Jan 3 (it fell behind).
    rows = [bar_row(i + 1, 1, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), 10 + i) for i in range(5)]
    rows += [bar_row(10 + i, 2, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), 20 + i) for i in range(3)]
    store.append(bars(spark, rows), "ohlcv")
    return store


def update_responses(spark):
    return responses(spark, [
        response(1, "AAABTC", [kline(D[4], "14"), kline(D[5], "15"), kline(D[6], "16")]),
        response(2, "BBBBTC", [kline(D[3], "23"), kline(D[4], "24"), kline(D[5], "25")]),
        response(3, "AAAUSDT", [kline(D[0], "1"), kline(D[1], "2")]),
        response(4, "CCCBTC", [kline(D[0], "1"), kline(D[1], "2")]),
        response(5, "AAABTC", None, status=429, body="{}"),
        response(1, "AAABTC", [kline(D[4], "14"), kline(D[5], "15"), kline(D[6], "16")]),
    ])


def keys(df):
    return sorted((r.market_pair_id, r.open_time) for r in df.collect())


def test_incremental_update_tops_up_each_pair_and_reruns_add_nothing(spark, scratch):
    store = seeded_store(spark, f"{scratch}/store")
    first = ing.incremental_update(store, update_responses(spark), "BTC", "1d", LOAD)
    assert keys(first) == [(1, dt.datetime(2024, 1, 6)), (2, dt.datetime(2024, 1, 4)),
                           (2, dt.datetime(2024, 1, 5))]
    again = ing.incremental_update(store, update_responses(spark), "BTC", "1d", LOAD)
    assert again.count() == 0
    stored = store.read("ohlcv")
    assert stored.count() == 11
    assert stored.select("id").distinct().count() == 11
    rejects = store.read_log("response_rejects", ing.REJECTS_SCHEMA)
    assert [r.response_id for r in rejects.collect()] == [5]


def test_append_bars_any_quote_and_idempotent(spark, scratch):
    store = seeded_store(spark, f"{scratch}/store")
    out = ing.append_bars(store, update_responses(spark), LOAD)
    assert (3, dt.datetime(2024, 1, 1)) in keys(out)
    assert ing.append_bars(store, update_responses(spark), LOAD).count() == 0


def test_stream_equals_batch_and_survives_restart(spark, scratch):
    batch_store = seeded_store(spark, f"{scratch}/batch")
    expected = keys(ing.incremental_update(batch_store, update_responses(spark), "BTC", "1d", LOAD))
    store = seeded_store(spark, f"{scratch}/stream")
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    rows = update_responses(spark).collect()
    for i, chunk in enumerate([rows[:2], rows[2:4]]):
        spark.createDataFrame(chunk, schemas.KLINE_RESPONSES).coalesce(1).write.parquet(
            f"{landing}/part={i}")
    stream_ingest(spark, landing, store.location, checkpoint, load_time=LOAD)
    # A restart after more responses land, including a re-delivered one.
    spark.createDataFrame(rows[4:], schemas.KLINE_RESPONSES).coalesce(1).write.parquet(
        f"{landing}/part=2")
    stream_ingest(spark, landing, store.location, checkpoint, load_time=LOAD)
    new = store.read("ohlcv").where(F.col("id") > 12)  # the seeded bars have ids up to 12
    assert keys(new) == expected


def test_load_trading_pairs_and_backfill(spark, scratch):
    store = seeded_store(spark, f"{scratch}/store")
    t = dt.datetime(2024, 1, 20)
    lst = listing(spark, [(7, 1, t, [("AAABTC", "AAA", "BTC"), ("NEWBTC", "NEW", "BTC"),
                                     ("NEWUSDT", "NEW", "USDT"), ("ODDETH", "ODD", "ETH"),
                                     ("NULLBTC", None, "BTC"), ("NEWBTC", "NEW", "BTC")])])
    load = ing.load_trading_pairs(store, lst, 1, ing.QUOTES, t)
    assert [(r.id, r.symbol) for r in load.currencies.collect()] == [(10, "NEW")]
    got = sorted((r.id, r.symbol, r.base_currency_id, r.quote_currency_id)
                 for r in load.pairs.collect())
    assert got == [(4, "NEWBTC", 10, 1), (5, "NEWUSDT", 10, 2)]
    assert load.quarantined.count() == 1
    again = ing.load_trading_pairs(store, lst, 1, ing.QUOTES, t)
    assert again.pairs.count() == 0 and again.currencies.count() == 0
    pages = responses(spark, [
        response(1, "NEWBTC", [kline(D[2], "3"), kline(D[3], "4"), kline(D[4], "5")], page_no=0),
        response(2, "NEWBTC", [kline(D[0], "1"), kline(D[1], "2"), kline(D[2], "3")], page_no=1),
        response(3, "NEWBTC", [kline(D[0], "1")], page_no=2),
        response(4, "AAABTC", [kline(D[8], "1"), kline(D[9], "2")], page_no=0),
    ])
    filled = ing.backfill_bars(store, pages, "BTC", "1d", t)
    assert keys(filled) == [(4, dt.datetime(2024, 1, d)) for d in (1, 2, 3, 4)]
    assert ing.backfill_bars(store, pages, "BTC", "1d", t).count() == 0


def test_bootstrap_twice_changes_nothing(spark, scratch):
    store = MarketStore(spark, f"{scratch}/fresh")
    t = dt.datetime(2024, 1, 20)
    lst = listing(spark, [(1, 1, t, [("AAABTC", "AAA", "BTC"), ("AAAUSDT", "AAA", "USDT")])])
    pages = responses(spark, [response(1, "AAABTC", [kline(D[0], "1"), kline(D[1], "2"),
                                                     kline(D[2], "3")])])
    first = ing.bootstrap(store, exchanges(spark), lst, pages, load_time=t)
    assert sorted(r.open_time.day for r in first.collect()) == [1, 2]
    counts = {n: store.read(n).count() for n in schemas.STORED_TABLES}
    ing.bootstrap(store, exchanges(spark), lst, pages, load_time=t)
    assert {n: store.read(n).count() for n in schemas.STORED_TABLES} == counts
    assert counts == {"exchanges": 1, "cryptocurrencies": 3, "market_pairs": 2, "ohlcv": 2}


def test_bar_summary_tracks_loads_and_clears(spark, scratch):
    store = seeded_store(spark, f"{scratch}/store")
    before = {(r.market_pair_id, r.timeframe): (r.last_open_time, r.max_id)
              for r in store.bar_summary().collect()}
    assert before == {(1, "1d"): (dt.datetime(2024, 1, 5), 5), (2, "1d"): (dt.datetime(2024, 1, 3), 12)}
    new = ing.incremental_update(store, update_responses(spark), "BTC", "1d", LOAD)
    after = {(r.market_pair_id, r.timeframe): r for r in store.bar_summary().collect()}
    assert after[(2, "1d")].last_open_time == dt.datetime(2024, 1, 5)
    assert max(r.max_id for r in after.values()) == max(r.id for r in new.collect())
    assert min(r.id for r in new.collect()) > 12
    mt.clear_bars(store)
    assert store.bar_summary().count() == 0


def test_apply_defaults_fills_only_missing_columns(spark):
    df = spark.createDataFrame([(7, None, "XYZ", False)], "id long, name string, symbol string, is_active boolean")
    row = ing.apply_defaults(df, "cryptocurrencies", LOAD).collect()[0]
    assert (row.is_active, row.created_at, row.updated_at) == (False, LOAD, LOAD)


def test_differing_copy_of_a_stored_bar_is_reported(spark, scratch):
    store = seeded_store(spark, f"{scratch}/store")
    # Jan 5 of AAABTC is stored with close 14; this response says 99.
    r = responses(spark, [response(1, "AAABTC", [kline(D[4], "99"), kline(D[5], "15"),
                                                 kline(D[6], "16")])])
    new = ing.incremental_update(store, r, "BTC", "1d", LOAD)
    assert keys(new) == [(1, dt.datetime(2024, 1, 6))]
    conflicts = store.read_log(
        "bar_conflicts",
        "market_pair_id bigint, timeframe string, open_time timestamp, open_price decimal(38,20), "
        "high_price decimal(38,20), low_price decimal(38,20), close_price decimal(38,20), "
        "volume decimal(28,8), stored_open_price decimal(38,20), stored_high_price decimal(38,20), "
        "stored_low_price decimal(38,20), stored_close_price decimal(38,20), "
        "stored_volume decimal(28,8)").collect()
    assert [(c.market_pair_id, c.open_time, int(c.close_price), int(c.stored_close_price))
            for c in conflicts] == [(1, dt.datetime(2024, 1, 5), 99, 14)]


def test_rebuilt_summary_keeps_contents(spark, scratch):
    store = seeded_store(spark, f"{scratch}/store")
    before = sorted(store.bar_summary().collect())
    store.reset_summary()
    assert sorted(store.bar_summary().collect()) == before
