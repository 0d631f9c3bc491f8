"""Weekly and monthly bars kept beside the daily ones, brought up to date bucket by bucket.

A load notes the daily bars it is about to add, adds them, then computes anew only the
weeks and months they open in. The note is struck off last, so after a failed write
the next run also brings the buckets up to date that the failed one had touched.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators.resample import bucket_start, resample_bars
from marketframe.plans import ingest as ing
from marketframe.plans.store import MarketStore

SOURCE, TARGETS = "1d", ("1w", "1M")
NOTED_SCHEMA = "batch string, market_pair_id bigint, open_time timestamp"
KEY = ["market_pair_id", "timeframe", "open_time"]


def build_rollups(store: MarketStore) -> None:
    """Write the weekly and monthly bars of all stored daily bars, unless the table exists."""
    if not store.exists("rollups"):
        store.write_months(_resampled(store.read("ohlcv")), "rollups")


def _resampled(bars: DataFrame) -> DataFrame:
    rows = reduce(DataFrame.union, [resample_bars(bars, SOURCE, target) for target in TARGETS])
    return rows.withColumn(schemas.OPEN_MONTH, F.trunc("open_time", "month"))


def _noted(store: MarketStore) -> DataFrame:
    """Daily bars noted by loads whose buckets are not up to date yet."""
    try:
        noted = store.read_log("rollup_noted", NOTED_SCHEMA)
    except AnalysisException:
        return store.spark.createDataFrame([], NOTED_SCHEMA)
    try:
        return noted.join(store.read_log("rollup_done", "batch string"), "batch", "left_anti")
    except AnalysisException:
        return noted


def refresh_rollups(store: MarketStore, responses: DataFrame, load_time=None) -> DataFrame:
    """Add all landed bars not stored yet; return the weekly and monthly bars that this changes.

    Each returned bar counts all of its daily bars in ``bar_count`` and the new ones
    among them in ``added_bars``. Buckets without new bars are neither read nor written.
    """
    build_rollups(store)
    landed = ing.land(store, responses)
    t = store.tables()
    decoded = store.stage(ing.decoded_bars(landed, t.market_pairs), "rollup_candidates")
    new = store.stage(ing.not_stored(decoded, t.ohlcv), "rollup_bars")
    daily = new.where(F.col("timeframe") == SOURCE)
    store.append_log(daily.select(F.lit(uuid.uuid4().hex).alias("batch"), "market_pair_id", "open_time"), "rollup_noted")
    ing.write_bars(store, new, "rollup_load", load_time)

    noted = store.stage(_noted(store), "rollup_pending")
    bars = store.read("ohlcv").where(F.col("timeframe") == SOURCE)
    added = noted.select("market_pair_id", "open_time").distinct()
    parts = []
    for target in TARGETS:
        touched = added.groupBy("market_pair_id", bucket_start(F.col("open_time"), target).alias("bucket")).agg(F.count("*").alias("added_bars"))
        # A week can reach into the month after its start, so bars are looked for in both.
        near = touched.select(F.col("bucket").alias("open_time")).union(touched.select(F.date_add("bucket", 6).cast("timestamp")))
        mine = ing.in_months_of(near, bars).withColumn("bucket", bucket_start(F.col("open_time"), target)).join(touched, ["market_pair_id", "bucket"], "left_semi")
        parts.append(resample_bars(mine, SOURCE, target).join(touched.withColumnRenamed("bucket", "open_time"), ["market_pair_id", "open_time"]))
    fresh = store.stage(reduce(DataFrame.unionByName, parts).withColumn(schemas.OPEN_MONTH, F.trunc("open_time", "month")), "rollups")
    if not fresh.isEmpty():
        others = ing.in_months_of(fresh, store.read("rollups")).join(fresh.select(*KEY), KEY, "left_anti")
        store.replace_months(others.unionByName(fresh.drop("added_bars")), "rollups", "rollups")
    store.append_log(noted.select("batch").distinct(), "rollup_done")
    return fresh.select(*schemas.ROLLUPS.fieldNames()[:-1], "added_bars")
