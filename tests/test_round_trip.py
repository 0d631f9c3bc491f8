"""Bars encoded as backward-paged kline responses decode to the same bars."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from builders import LOAD, currencies, listing, response, responses
from marketframe.operators import filters as flt
from marketframe.plans import ingest as ing
from marketframe.plans import maintenance as mt
from marketframe.plans.store import MarketStore
from marketframe.sources import klines as kl
from marketframe.sources import tables as tb

EPOCH = dt.datetime(1970, 1, 1)


def to_ms(t: dt.datetime) -> int:
    return int((t - EPOCH).total_seconds() * 1000)


def encode(bar) -> list:
    """One stored bar as a positional kline; prices as text, times as numbers."""
    return [to_ms(bar.open_time), str(bar.open_price), str(bar.high_price), str(bar.low_price),
            str(bar.close_price), "0", to_ms(bar.close_time), str(bar.volume), 1, "0", "0", "0"]


def test_paged_encoding_round_trips(spark, data_dir):
    t = tb.read_tables(spark, f"{data_dir}/sf0.01", strict=False)
    stored = mt.dedupe_stored_bars(flt.filter_timeframe(t.ohlcv, "1d")
                                   .where(F.col("market_pair_id") == 102))
    bars = sorted(stored.collect(), key=lambda b: b.open_time)
    assert len(bars) > 2000
    klines = [encode(b) for b in bars]
    # The still-open bar follows the newest stored bar on page 0.
    newest = bars[-1]
    open_bar = encode(newest)
    open_bar[0] = to_ms(newest.open_time + dt.timedelta(days=1))
    klines.append(open_bar)
    pages, end = [], len(klines)
    while True:
        start = max(end - 1000, 0)
        pages.append(klines[start:end])
        if start == 0:
            pages.append(klines[0:1])
            break
        end = start + 1  # consecutive pages overlap by one kline
    rows = [response(i + 1, "WERGABTC", None, page_no=i, body=json.dumps(p))
            for i, p in enumerate(pages)]
    got = kl.stitch_pages(responses(spark, rows)).orderBy("open_time").collect()
    want = [(b.open_time, b.close_time, b.open_price, b.high_price, b.low_price, b.close_price,
             b.volume) for b in bars]
    assert [(g.open_time, g.close_time, g.open_price, g.high_price, g.low_price, g.close_price,
             g.volume) for g in got] == want


def test_upsert_currency_rows_appends_once(spark, scratch):
    store = MarketStore(spark, f"{scratch}/s")
    mt.create_tables(store)
    store.append(currencies(spark, [(1, "BTC"), (5, "ETH")]), "cryptocurrencies")
    lst = listing(spark, [(1, 1, LOAD, [("ETHBTC", "ETH", "BTC"), ("DOTUSDT", "DOT", "USDT"),
                                        ("KSMBTC", "KSM", "BTC")])])
    new = ing.upsert_currency_rows(store, lst, 1, ing.QUOTES, LOAD)
    assert [(r.id, r.symbol, r.name, r.is_active) for r in new.orderBy("id").collect()] == [
        (6, "DOT", None, True), (7, "USDT", None, True), (8, "KSM", None, True)]
    assert ing.upsert_currency_rows(store, lst, 1, ing.QUOTES, LOAD).count() == 0
    assert store.read("cryptocurrencies").count() == 5
