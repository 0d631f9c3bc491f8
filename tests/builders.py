"""Small hand-built tables for tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from marketframe import schemas

LOAD = dt.datetime(2024, 1, 22)


def day(d: str) -> dt.datetime:
    return dt.datetime.fromisoformat(d)


def bar_row(id_, pair, open_time, close, timeframe="1d", open_=None, high=None, low=None,
            volume="1", close_ms=86_400_000):
    o = Decimal(str(open_ if open_ is not None else close))
    c = Decimal(str(close))
    h = Decimal(str(high if high is not None else max(o, c)))
    lo = Decimal(str(low if low is not None else min(o, c)))
    return (id_, pair, "OHLCV", timeframe, o, h, lo, c, Decimal(str(volume)), open_time,
            open_time + dt.timedelta(milliseconds=close_ms - 1), LOAD)


def bars(spark, rows):
    return spark.createDataFrame(rows, schemas.OHLCV)


def pairs(spark, rows):
    """rows: (id, base_id, quote_id, symbol[, exchange_id])."""
    full = [(r[0], r[1], r[2], r[3], r[4] if len(r) > 4 else 1, True, LOAD, LOAD) for r in rows]
    return spark.createDataFrame(full, schemas.MARKET_PAIRS)


def currencies(spark, rows):
    """rows: (id, symbol)."""
    return spark.createDataFrame([(i, None, s, True, LOAD, LOAD) for i, s in rows],
                                 schemas.CRYPTOCURRENCIES)


def exchanges(spark):
    return spark.createDataFrame([(1, "Test Venue", None, True, LOAD, LOAD)], schemas.EXCHANGES)


def kline(open_ms: int, close: str, volume: str = "10", span_ms: int = 86_400_000):
    """A positional kline; field 5 differs from field 7 so the volume source is visible."""
    return [open_ms, close, close, close, close, "999999", open_ms + span_ms - 1, volume, 7, "0",
            "0", "0"]


def response(rid, symbol, klines, status=200, page_no=0, timeframe="1d",
             fetched_at=dt.datetime(2024, 1, 22, 1), body=None):
    text = body if body is not None else json.dumps(klines)
    return (rid, symbol, timeframe, page_no, status, text, fetched_at)


def responses(spark, rows):
    return spark.createDataFrame(rows, schemas.KLINE_RESPONSES)


def listing(spark, rows):
    """rows: (listing_id, exchange_id, fetched_at, [(symbol, base, quote), ...])."""
    return spark.createDataFrame(rows, schemas.EXCHANGE_LISTINGS)


MS_DAY = 86_400_000


def ms(d: str) -> int:
    return int((day(d) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
