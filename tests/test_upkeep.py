"""Corrections, delisted pairs, new pairs, holes and the backtest, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from builders import LOAD, bar_row, bars, kline, pairs, response, responses
from marketframe.operators import continuity
from marketframe.plans import maintenance as mt
from marketframe.plans.backtest import momentum_backtest
from test_loads import D, seeded_store

LATER = LOAD + dt.timedelta(days=1)


def corrections(spark):
    late = response(1, "AAABTC", [kline(D[1], "99"), kline(D[2], "12", "1"), kline(D[8], "1"), kline(D[9], "1")], fetched_at=LATER)
    early = response(2, "BBBBTC", [kline(D[0], "77"), kline(D[1], "77")], fetched_at=LOAD - dt.timedelta(days=1))
    return responses(spark, [late, early])


def test_dedupe_rewrites_only_months_with_copies(spark, scratch):
    store = seeded_store(spark, f"{scratch}/store")
    store.append(bars(spark, [bar_row(50, 1, dt.datetime(2024, 1, 1), 5), bar_row(51, 1, dt.datetime(2023, 5, 1), 5)]), "ohlcv")
    untouched = [f for f in store.read("ohlcv").inputFiles() if "2023-05" in f]
    assert sorted(r.id for r in mt.rewrite_deduped(store).collect()) == [1, 2, 3, 4, 5, 10, 11, 12, 51]
    assert [f for f in store.read("ohlcv").inputFiles() if "2023-05" in f] == untouched


def test_holes_across_months_and_calendar_months(spark):
    days = [dt.datetime(2024, 1, 30), dt.datetime(2024, 1, 30), dt.datetime(2024, 2, 3), dt.datetime(2024, 2, 4)]
    rows = [bar_row(i, 1, t, 5) for i, t in enumerate(days)]
    rows += [bar_row(9 + i, 7, dt.datetime(2024, m, 1), 5, timeframe="1M") for i, m in enumerate((1, 2, 5))]
    found = continuity.missing_stretches(bars(spark, rows), pairs(spark, [(1, 1, 2, "AAABTC")])).orderBy("market_pair_id").collect()
    assert [(r.symbol, r.first_missing, r.last_missing, r.missing_bars) for r in found] == [
        ("AAABTC", dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 2), 3), (None, dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1), 2)]


def test_backtest_knows_no_later_bars(spark):
    start, sunday = dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1)
    rows = [bar_row(p * 1000 + i, p, start + dt.timedelta(days=i), 100 + p * i) for p in (1, 2) for i in range(373) if p == 1 or i < 366]
    names = pairs(spark, [(1, 1, 9, "AAABTC"), (2, 2, 9, "BBBBTC")])
    one = momentum_backtest(bars(spark, rows), names, sunday, sunday).collect()
    gain = (100 + 372) / (100 + 365) - 1  # the second pair stops trading and returns nothing
    assert [(r.anchor, r.n_pairs, round(r.top_return - gain / 2, 12), r.bottom_return) for r in one] == [(sunday.date(), 2, 0, None)]
    later = [bar_row(9000 + i, 2, sunday + dt.timedelta(days=8 + i), 10_000, volume="9") for i in range(5)]
    assert momentum_backtest(bars(spark, rows + later), names, sunday, sunday).collect() == one
