"""The served ranking end to end on hand-built pairs and bars (all made up for the test)."""

from __future__ import annotations

import datetime as dt

from builders import bar_row, bars, pairs
from marketframe.plans import ranking as rk

START = dt.datetime(2023, 1, 1)
AS_OF = "2024-01-18"          # anchor Sunday 2024-01-14; window 2023-10-31 .. 2024-01-14


def history(pair, first_id, days, close=lambda i: 1.0 + 0.001 * i, volume=1):
    return [bar_row(first_id + i, pair, START + dt.timedelta(days=i), close(i), volume=volume)
            for i in range(days)]


def test_served_ranking_rules(spark):
    p = pairs(spark, [
        (1, 11, 1, "AAABTC"),      # rising, volume 5
        (2, 12, 1, "BBBBTC"),      # falling, volume 5 (tie with pair 1: lower id first)
        (3, 13, 1, "SUPERBTC"),    # excluded: contains UP
        (4, 14, 1, "CCCBTC"),      # too little history
        (5, 15, 1, "DDDBTC"),      # a zero close in the window: unranked
        (6, 16, 2, "EEEUSDT"),     # not BTC-quoted by symbol
        (7, 17, 1, "FFFBTC"),      # flat, with repeated rows in the window
    ])
    rows = (history(1, 1_000, 400, volume=5)
            + history(2, 2_000, 400, close=lambda i: 2.0 - 0.001 * i, volume=5)
            + history(3, 3_000, 400, volume=99)
            + history(4, 4_000, 300, volume=99)
            + history(5, 5_000, 400, close=lambda i: 0 if i == 370 else 1 + i / 100, volume=1)
            + history(6, 6_000, 400, volume=99)
            + history(7, 7_000, 400, close=lambda i: 3.0, volume=1)
            + [bar_row(9_000 + i, 7, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), 3.0)
               for i in range(3)])
    b = bars(spark, rows)
    universe = {r.market_pair_id: r.volume_rank
                for r in rk.liquid_universe(b, p, "weekly", min_bars=330, k=50).collect()}
    assert universe == {1: 1, 2: 2, 5: 3, 7: 4}   # 5 and 7 tie on volume: lower id first
    out = {r.market_pair_id: r for r in rk.momentum_ranking(b, p, AS_OF).collect()}
    assert set(out) == {1, 2, 7}
    # Newest-first series: a rising price scores negative and ranks first.
    assert out[1].score < 0 < out[2].score and out[7].score == 0.0
    assert [out[i].rank for i in (1, 7, 2)] == [1, 2, 3]
    assert {r.bucket for r in out.values()} == {"top"}
    asc = {r.market_pair_id: r for r in rk.momentum_ranking(b, p, AS_OF, order="asc").collect()}
    # Oldest-first fits drop the newest 14 bars, and with them pair 5's zero close of
    # January 6, so pair 5 is scored; its steep rise ranks first.
    assert set(asc) == {1, 2, 5, 7}
    assert asc[5].rank == 1 and asc[1].rank == 2 and asc[1].score > 0 > asc[2].score
    top1 = rk.liquid_universe(b, p, "weekly", min_bars=330, k=1).collect()
    assert [r.market_pair_id for r in top1] == [1]
