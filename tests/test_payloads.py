"""Decoding landed responses and listings. All payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import MS_DAY, kline, listing, ms, pairs, response, responses
from marketframe.sources import klines as kl
from marketframe.sources import listings as ls

D = [ms("2024-01-01") + i * MS_DAY for i in range(8)]


def paged(spark):
    """A backward paging run: pages overlap by one kline and end with a one-kline page."""
    rows = [
        response(1, "AAABTC", [kline(D[4], "4"), kline(D[5], "5"), kline(D[6], "6")], page_no=0),
        response(2, "AAABTC", [kline(D[2], "2"), kline(D[3], "3"), kline(D[4], "4")], page_no=1),
        response(3, "AAABTC", [kline(D[1], "1"), kline(D[2], "2")], page_no=2),
        response(4, "AAABTC", [kline(D[1], "1")], page_no=3),
        response(4, "AAABTC", [kline(D[1], "1")], page_no=3),  # delivered twice
    ]
    return responses(spark, rows)


def test_stitch_pages_keeps_each_bar_once(spark):
    got = kl.stitch_pages(paged(spark)).orderBy("open_time").collect()
    assert [r.close_price for r in got] == [Decimal(i) for i in (1, 2, 3, 4, 5)]
    assert got[0].open_time == dt.datetime(2024, 1, 2)
    assert got[0].close_time == dt.datetime(2024, 1, 2, 23, 59, 59, 999000)
    assert got[0].volume == Decimal("10")


def test_bad_responses_are_rejected(spark):
    rows = [
        response(1, "AAABTC", None, status=429, body='{"code":-1003,"msg":"limit"}'),
        response(2, "AAABTC", None, body='{"code":-1121,"msg":"Invalid symbol."}'),
        response(3, "AAABTC", []),
        response(4, "AAABTC", None, body="<html>busy</html>", status=503),
        response(5, "AAABTC", None, body=""),
        response(6, "AAABTC", [kline(D[0], "1"), kline(D[1], "2")]),
        response(6, "AAABTC", [kline(D[0], "1"), kline(D[1], "2")]),
    ]
    good, rejects = kl.split_failed_responses(responses(spark, rows))
    assert {(r.response_id, r.reason) for r in rejects.collect()} == {
        (1, "status"), (2, "body"), (4, "status"), (5, "body")}
    assert sorted(r.response_id for r in good.collect()) == [3, 6]
    assert kl.stitch_pages(responses(spark, rows)).count() == 1


def test_differing_copies_latest_fetch_wins(spark):
    early, late = dt.datetime(2024, 1, 20), dt.datetime(2024, 1, 21)
    rows = [response(1, "AAABTC", [kline(D[0], "1"), kline(D[1], "9")], fetched_at=early),
            response(2, "AAABTC", [kline(D[0], "2"), kline(D[1], "9")], fetched_at=late),
            response(3, "AAABTC", [kline(D[0], "3"), kline(D[1], "9")], fetched_at=late)]
    got = kl.stitch_pages(responses(spark, rows)).collect()
    assert [r.close_price for r in got] == [Decimal(3)]


def test_klines_decode_field_seven_as_volume(spark):
    r = responses(spark, [response(1, "AAABTC", [kline(D[0], "1.5", volume="52.5")])])
    p = pairs(spark, [(11, 1, 2, "AAABTC"), (12, 1, 2, "AAABTC"), (13, 3, 2, "BBBBTC")])
    got = kl.klines_to_bars(r, p).collect()
    assert sorted(x.market_pair_id for x in got) == [11, 12]
    assert all(x.volume == Decimal("52.5") and x.close_price == Decimal("1.5") for x in got)
    flt = kl.klines_to_float_bars(r).collect()[0]
    assert flt.volume == 52.5 and flt.open_time == dt.datetime(2024, 1, 1)


def test_ingest_counts(spark):
    got = kl.ingest_counts(paged(spark)).collect()[0]
    assert (got.responses, got.klines, got.bars) == (4, 5, 5)


def test_listing_entries_and_currency_order(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, 1, t, [("ETHBTC", "ETH", "BTC")]),
            (2, 1, t + dt.timedelta(days=1),
             [("ETHBTC", "ETH", "BTC"), ("ETHUSDT", "ETH", "USDT"), ("XBTC", None, "BTC"),
              ("DOTEUR", "DOT", "EUR"), ("ETHBTC", "ETH", "BTC"), ("DOTBTC", "DOT", "BTC")]),
            (3, 2, t + dt.timedelta(days=5), [("ZZZBTC", "ZZZ", "BTC")])]
    lst = listing(spark, rows)
    info = ls.read_exchange_info(lst.unionByName(lst))
    assert info.count() == 8
    kept = ls.first_occurrences(ls.kept_entries(lst, 1)).orderBy("position").collect()
    assert [(r.symbol, r.position) for r in kept] == [("ETHBTC", 0), ("ETHUSDT", 1), ("DOTBTC", 5)]
    seen = {r.symbol: r.first_seen for r in ls.currency_symbols(ls.kept_entries(lst, 1)).collect()}
    assert seen == {"ETH": 0, "BTC": 1, "USDT": 3, "DOT": 10}
