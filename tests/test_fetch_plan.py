"""Where the next requests start: per pair, or only pairs level with the newest bar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import bar_row, bars
from marketframe.functions.columns import epoch_ms_to_second, next_start_ms
from marketframe.operators import aggregates as agg


def lagging(spark, extra=()):
    rows = [bar_row(1, 1, dt.datetime(2024, 1, 10), 5), bar_row(2, 2, dt.datetime(2024, 1, 8), 5)]
    return bars(spark, rows + list(extra))


def test_pair_scope_keeps_laggards_and_global_does_not(spark):
    b = lagging(spark)
    assert sorted(r.market_pair_id for r in agg.last_entries(b, "1d", "pair").collect()) == [1, 2]
    assert [r.market_pair_id for r in agg.last_entries(b, "1d", "global").collect()] == [1]
    lag = agg.lagging_pairs(b, "1d").collect()
    assert [(r.market_pair_id, r.days_behind) for r in lag] == [(2, 2)]


def test_newer_intraday_bar_empties_global_selection(spark):
    b = lagging(spark, [bar_row(3, 1, dt.datetime(2024, 1, 10, 4), 5, "4h")])
    assert agg.last_entries(b, "1d", "global").count() == 0
    assert agg.last_entries(b, "1d", "pair").count() == 2


def test_epoch_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 10), 1704067200999)], "t timestamp, ms long")
    row = df.select(next_start_ms("t", "1d").alias("n"), next_start_ms("t", "1M").alias("m"),
                    epoch_ms_to_second(F.col("ms")).alias("s")).collect()[0]
    assert row.n == 1704931200000
    assert row.m == 1707523200000
    assert row.s == dt.datetime(2024, 1, 1)
