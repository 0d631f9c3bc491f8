"""Rollups, resampling, numbering and bar-quality reports on hand-made bars."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import bar_row, bars, day
from marketframe.operators import aggregates as agg
from marketframe.operators import resample as rs

H4 = 4 * 3_600_000


def three_bars(spark):
    rows = [
        bar_row(1, 7, day("2024-01-10T00:00:00"), 11, "4h", open_=10, high=12, low=9, volume=1, close_ms=H4),
        bar_row(2, 7, day("2024-01-10T04:00:00"), 8, "4h", open_=11, high=20, low=5, volume=2, close_ms=H4),
        bar_row(3, 7, day("2024-01-10T08:00:00"), 7.5, "4h", open_=8, high=9, low=7, volume=4, close_ms=H4),
    ]
    return bars(spark, rows)


def test_endpoint_rollup_ignores_interior_bars(spark):
    row = rs.daily_endpoint_rollup(three_bars(spark)).collect()[0]
    assert (row.daily_open, row.daily_high, row.daily_low, row.daily_close, row.daily_volume) == (
        Decimal(8), Decimal(12), Decimal(7), Decimal(11), Decimal(5))


def test_resample_uses_every_bar(spark):
    row = rs.resample_bars(three_bars(spark), "4h", "1d").collect()[0]
    assert (row.open_price, row.high_price, row.low_price, row.close_price, row.volume) == (
        Decimal(10), Decimal(20), Decimal(5), Decimal("7.5"), Decimal(7))
    assert row.bar_count == 3
    assert row.open_time == day("2024-01-10")
    assert row.close_time == day("2024-01-10T23:59:59.999")


def test_resample_counts_repeated_rows_once_and_conserves_volume(spark):
    rows = [bar_row(i + 1, 1, day("2024-01-01") + dt.timedelta(days=i), 10 + i, volume=i + 1)
            for i in range(40)]
    rows.append(bar_row(99, 1, day("2024-01-03"), 500, volume=1000))  # a later, differing copy
    src = bars(spark, rows)
    weekly = rs.resample_bars(src, "1d", "1w").collect()
    monthly = rs.resample_bars(src, "1d", "1M").collect()
    total = sum(Decimal(i + 1) for i in range(40))
    assert sum(r.volume for r in weekly) == total
    assert sum(r.volume for r in monthly) == total
    assert all(r.open_time.weekday() == 0 for r in weekly)
    assert {r.open_time for r in monthly} == {day("2024-01-01"), day("2024-02-01")}
    feb = [r for r in monthly if r.open_time == day("2024-02-01")][0]
    assert feb.close_time == day("2024-02-29T23:59:59.999")
    assert max(r.high_price for r in weekly) < 500


def test_duplicate_report_and_bad_prices(spark):
    t = day("2024-01-10")
    rows = [bar_row(1, 1, t, 5), bar_row(2, 1, t, 5), bar_row(3, 2, t, 5, volume=2),
            bar_row(4, 2, t, 5, volume=3), bar_row(5, 3, t, 0),
            bar_row(6, 4, t, 5, open_=6, high=5.5, low=5)]
    rep = {r.market_pair_id: (r.copies, r.first_id, r.last_id, r.agree)
           for r in agg.duplicate_bar_report(bars(spark, rows)).collect()}
    assert rep == {1: (2, 1, 2, True), 2: (2, 3, 4, False)}
    bad = {(r.id, r.problem) for r in agg.bad_price_bars(bars(spark, rows)).collect()}
    assert bad == {(5, "non_positive"), (6, "high_below")}


def test_coverage_counts_distinct_open_times(spark):
    start = day("2023-01-01")
    base = [bar_row(i + 1, 1, start + dt.timedelta(days=i), 1) for i in range(329)]
    dup = base + [bar_row(1000, 1, start, 1)]
    intraday = base + [bar_row(1001, 1, start + dt.timedelta(hours=4), 1, "4h")]
    full = base + [bar_row(1002, 1, start + dt.timedelta(days=329), 1)]
    for rows, ok in ((base, False), (dup, False), (intraday, True), (full, True)):
        got = agg.covered_pairs(bars(spark, rows), "2023-01-01", 330).count()
        assert got == (1 if ok else 0)


def test_liquidity_stats_keeps_pairs_seen_by_only_one_side(spark):
    rows = [bar_row(1, 1, day("2023-03-01"), 5, "4h"),          # coverage, no daily bar
            bar_row(2, 2, day("2022-03-01"), 5, volume=10),     # daily bar before coverage
            bar_row(3, 3, day("2023-03-01"), 5, volume=4),
            bar_row(4, 3, day("2023-03-02"), 5, volume=6)]
    got = {r.market_pair_id: (r.bar_count, r.n_bars, r.avg_daily_volume)
           for r in agg.liquidity_stats(bars(spark, rows), "2023-01-01", "2022-01-01").collect()}
    assert got == {1: (1, 0, None), 2: (0, 1, 10.0), 3: (2, 2, 5.0)}
