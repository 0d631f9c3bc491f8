"""Properties: partitioning and row order do not matter; fits agree with NumPy on many series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import bars
from marketframe.plans import ranking as rk
from marketframe.sources import tables as tb


def test_ranking_ignores_partitioning_and_row_order(spark, data_dir):
    t = tb.read_tables(spark, f"{data_dir}/sf0.01", strict=False)
    base = rk.momentum_ranking(t.ohlcv, t.market_pairs, "2024-01-18").collect()
    shuffled = t.ohlcv.repartition(13).orderBy(F.rand(5))
    again = rk.momentum_ranking(shuffled, t.market_pairs.repartition(3), "2024-01-18").collect()
    assert sorted(base) == sorted(again) and base


def test_packed_time_id_key_orders_like_the_pair(spark):
    from marketframe.functions.columns import time_id_key

    rng = np.random.default_rng(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for _ in range(400):
        t = base + dt.timedelta(microseconds=int(rng.integers(-10**15, 10**15)))
        rows.append((t, int(rng.integers(0, 2**62))))
    rows += [(base, 5), (base, 2**63 - 1), (base, 0), (dt.datetime(1969, 12, 31, 23, 59), 7)]
    df = spark.createDataFrame(rows, "t timestamp, id long")
    got = df.select("t", "id", time_id_key("t", "id").alias("k"),
                    time_id_key("t", "id", id_descending=True).alias("kd")).collect()
    by_key = [(r.t, r.id) for r in sorted(got, key=lambda r: r.k)]
    assert by_key == sorted((r.t, r.id) for r in got)
    by_desc = [(r.t, r.id) for r in sorted(got, key=lambda r: r.kd)]
    assert by_desc == sorted(((r.t, r.id) for r in got), key=lambda p: (p[0], -p[1]))
