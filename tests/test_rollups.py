"""Rollups follow loads bucket by bucket. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from builders import LOAD, bar_row, bars, kline, response, responses
from marketframe.operators import aggregates as agg
from marketframe.operators import resample as rs
from marketframe.plans import rollups
from test_loads import D, seeded_store


def full(store):
    daily = store.read("ohlcv")
    return reduce(DataFrame.union, [rs.resample_bars(daily, "1d", t) for t in ("1w", "1M")])


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("broken", [None, "append", "replace_months"])
def test_touched_buckets_equal_a_full_resample(spark, scratch, monkeypatch, broken):
    store = seeded_store(spark, f"{scratch}/store")
    store.append(bars(spark, [bar_row(90, 1, dt.datetime(2023, 11, 8), 3)]), "ohlcv")
    landed = responses(spark, [response(1, "AAABTC", [kline(d, "5") for d in (D[3], D[5], D[8], D[9])])])
    rollups.build_rollups(store)
    untouched = [f for f in store.read("rollups").inputFiles() if "2023-11" in f]
    if broken:
        with monkeypatch.context() as m:
            m.setattr(store, broken, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                rollups.refresh_rollups(store, landed, LOAD)
    found = rollups.refresh_rollups(store, landed, LOAD).collect()
    day = dt.datetime(2024, 1, 1)
    assert {(r.timeframe, r.open_time, r.bar_count, r.added_bars) for r in found} == {("1w", day, 6, 1), ("1w", day + dt.timedelta(7), 1, 1), ("1M", day, 7, 2)}
    assert rows(store.read("rollups").select(*full(store).columns)) == rows(full(store))
    assert [f for f in store.read("rollups").inputFiles() if "2023-11" in f] == untouched
    assert rollups.refresh_rollups(store, landed, LOAD).count() == 0
