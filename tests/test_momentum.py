"""Scores, trimming direction, gaps, short series and ranking buckets on hand-made series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from builders import bar_row, bars, day, pairs
from marketframe.functions.columns import week_anchor, week_anchor_of
from marketframe.plans import ranking as rk


def closes_df(spark, series):
    """series: {pair: [close, ...]} with consecutive days from 2024-01-01, oldest first."""
    rows, i = [], 0
    for pair, values in series.items():
        for k, v in enumerate(values):
            i += 1
            rows.append(bar_row(i, pair, day("2024-01-01") + dt.timedelta(days=k), v))
    return bars(spark, rows).select("market_pair_id", "open_time", "close_price")


def test_week_anchor(spark):
    days = ["2023-12-30", "2023-12-31", "2024-01-03"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "d date")
    got = [r[0].isoformat() for r in df.select(week_anchor("d")).collect()]
    assert got == ["2023-12-24", "2023-12-31", "2023-12-31"]
    assert [week_anchor_of(dt.date.fromisoformat(d)).isoformat() for d in days] == got


def test_symbol_rules(spark):
    p = pairs(spark, [(1, 10, 1, "ETHBTC"), (2, 11, 1, "SUPERBTC"), (3, 12, 1, "ETHBULLBTC"),
                      (4, 13, 1, "USDCBTC"), (5, 10, 2, "ETHUSDT")])
    kept = [r.symbol for r in rk.symbol_candidates(p).collect()]
    assert kept == ["ETHBTC"]
