"""Structured Streaming ingestion of landed kline responses.

Responses are read as a file stream with the declared envelope schema. Keyed state
remembers which landed copy of every bar has won so far: the latest fetched, then the
higher response id. Each micro-batch passes on the keys it touched with their current
winners, and these are brought into the bar table: bars that no one stored are added,
and a bar that a stream added earlier takes the values of a copy that has overtaken
it. The table is thus the same however responses are cut into batches, repeated or
reordered. Progress and state live in the checkpoint folder, so a stopped stream
resumes where it left off. No watermark is used: it would drop a lagging pair's older
bars. The state holds one row per landed bar; for a long-running stream choose the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``), which keeps it
on disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions.columns import time_id_key
from marketframe.plans import ingest as ing
from marketframe.plans import upkeep
from marketframe.plans.store import MarketStore
from marketframe.session import ensure_utc
from marketframe.sources import klines as kl

BAR, BAD_KLINE, BAD_RESPONSE = "bar", "kline", "response"


def response_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses under ``landing`` (Parquet files) as a stream, with the declared schema."""
    stream = ensure_utc(spark).readStream.schema(schemas.KLINE_RESPONSES)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(landing)


def latest_copies(responses: DataFrame) -> DataFrame:
    """The winning copy of every finished bar so far, and every reject, by ``kind``.

    Works on streams as well as tables. A reject is its own key, so one delivered again
    stays one row.
    """
    landed = kl.landed_klines(responses)
    finished = F.col("position") < F.col("page_size") - 1
    kind = F.when(F.col("page_size").isNull(), BAD_RESPONSE).when(finished & kl.usable_bar(), BAR).when(finished, BAD_KLINE)
    keyed = landed.withColumn("kind", kind).where(F.col("kind").isNotNull())
    of_bar = F.col("kind") == BAR
    keys = [F.when(of_bar, F.col("open_time")).alias("open_time"), F.when(~of_bar, F.col("response_id")).alias("reject_id"), F.when(~of_bar, F.col("position")).alias("position")]
    values = ["close_time", *kl.VALUE_COLUMNS, "fetched_at", "response_id", "page_no", "status"]
    return (keyed.withColumn("_order", time_id_key("fetched_at", "response_id")).groupBy("kind", "symbol", "timeframe", *keys)
            .agg(*[F.max_by(c, "_order").alias(c) for c in values]))


def _start(spark: SparkSession, landing: str, store: MarketStore, checkpoint: str, name: str, bring_in: Callable[[DataFrame], None],
           max_files_per_trigger: int | None, available_now: bool):
    def apply(batch: DataFrame, epoch_id: int) -> None:
        rows = store.stage(batch, "stream")
        bad = rows.where(F.col("kind") == BAD_RESPONSE).withColumn("reason", F.when(F.col("status") != kl.OK_STATUS, "status").otherwise("body"))
        ing.append_unlogged(store, bad.select(*kl.ENVELOPE, "reason"), "response_rejects", ["response_id"], ing.REJECTS_SCHEMA)
        bad = rows.where(F.col("kind") == BAD_KLINE).select("response_id", "symbol", "timeframe", "position")
        ing.append_unlogged(store, bad, "bar_rejects", ["response_id", "position"], ing.BAR_REJECTS_SCHEMA)
        bring_in(rows.where(F.col("kind") == BAR).withColumn("data_type", F.lit(kl.DATA_TYPE)))

    copies = latest_copies(response_stream(spark, landing, max_files_per_trigger))
    writer = copies.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def stream_ingest(spark: SparkSession, landing: str, location: str, checkpoint: str,
                  quote: str = "BTC", timeframe: str = "1d", max_files_per_trigger: int | None = None,
                  load_time=None, available_now: bool = True):
    """Append finished ``quote`` bars of ``timeframe`` to the store at ``location`` as responses land.

    Bars stored before the stream keep their values; differing copies of them go to the
    ``bar_conflicts`` log. With ``available_now`` the stream processes everything landed
    so far in micro-batches and stops; otherwise it keeps running and the started query
    is returned for the caller to manage.
    """
    store = MarketStore(spark, location)

    def bring_in(copies: DataFrame) -> None:
        t = store.tables()
        have = ing.pairs_with_bars(store.bar_summary(), timeframe).withColumnRenamed("market_pair_id", "id")
        pairs = ing.quote_pair_ids(t.market_pairs, t.cryptocurrencies, quote).join(have, "id", "left_semi")
        upkeep.follow_copies(store, copies.where(F.col("timeframe") == timeframe), pairs, correct=False, load_time=load_time)

    return _start(spark, landing, store, checkpoint, f"ingest_{quote}_{timeframe}", bring_in, max_files_per_trigger, available_now)


def stream_corrected_bars(spark: SparkSession, landing: str, location: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, load_time=None, available_now: bool = True):
    """Keep the bar table true to the exchange as responses land: add missing bars and apply later corrections.

    Bars of all pairs and timeframes count. A stored bar takes the values of a landed
    copy that was fetched after the bar was stored. :func:`upkeep.followed_changes`
    tells what came of it.
    """
    store = MarketStore(spark, location)

    def bring_in(copies: DataFrame) -> None:
        upkeep.follow_copies(store, copies, store.read("market_pairs"), correct=True, load_time=load_time)

    return _start(spark, landing, store, checkpoint, "corrected_bars", bring_in, max_files_per_trigger, available_now)
