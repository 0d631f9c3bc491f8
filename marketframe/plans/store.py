"""A folder of Parquet tables that the loaders read from and append to.

Layout: ``{location}/{table}`` for the four stored tables, with the bar
table partitioned by ``open_month`` so that time-bounded reads and the
loaders' duplicate checks touch only the months involved. Each load first
stages its rows under ``{location}/_loads/{job}/{batch}``; the staged copy
is what the job returns and what it appends, so the rows reported are
exactly the rows written, and a retried append recomputes against the
table as it then stands.

Next to the bar table the store keeps a bar summary under
``_state/bar_summary``: per pair and timeframe the newest open time and the
highest id stored. Loads ask it which pairs already hold bars and where new
ids start, so a load or a stream micro-batch reads a table of one row per
pair instead of scanning the whole bar table. Each append records its
summary before the bars themselves, so after a failed append the summary
can only claim more than is stored, never less: ids stay unique, and a pair
it claims to hold bars is topped up (with the stored-bar check) rather than
backfilled.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.session import ensure_utc
from marketframe.sources.tables import MarketTables, check_schema

SUMMARY = "_state/bar_summary"
SUMMARY_SCHEMA = "market_pair_id bigint, timeframe string, last_open_time timestamp, max_id bigint, generation bigint"


def summarize_bars(bars: DataFrame) -> DataFrame:
    """Newest open time and highest id per pair and timeframe (map-side partial aggregate)."""
    return (bars.groupBy("market_pair_id", "timeframe")
            .agg(F.max("open_time").alias("last_open_time"), F.max("id").alias("max_id")))


class MarketStore:
    """The four stored tables under one folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = ensure_utc(spark)
        self.location = location.rstrip("/")
        self._checked: set[str] = set()
        self._restore()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def stored_schema(self, name: str):
        by_month = {"ohlcv": schemas.OHLCV_STORED, "rollups": schemas.ROLLUPS}
        return by_month.get(name) or schemas.STORED_TABLES[name]

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.schema(self.stored_schema(name)).parquet(self.path(name))
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        """Read a stored table with its declared schema, failing on files of other types.

        The file schema is checked on the first read of each table through
        this store; later reads (every micro-batch of a stream) skip it. A
        table that exists but holds no data file yet (freshly created or
        cleared) reads as empty with the declared schema.
        """
        declared = self.stored_schema(name)
        path = self.path(name)
        if name not in self._checked:
            try:
                footer = self.spark.read.parquet(path).schema
            except AnalysisException as e:
                if "UNABLE_TO_INFER_SCHEMA" not in str(e):
                    raise
                footer = None
            if footer is not None:
                check_schema(footer, declared, f"{name} at {path}")
                self._checked.add(name)
        return self.spark.read.schema(declared).parquet(path)

    def tables(self) -> MarketTables:
        bars = self.read("ohlcv")
        return MarketTables(self.read("exchanges"), self.read("cryptocurrencies"),
                            self.read("market_pairs"), bars)

    def stage(self, df: DataFrame, job: str) -> DataFrame:
        """Write ``df`` once under ``_loads/{job}/{batch}`` and return the written copy."""
        path = f"{self.location}/_loads/{job}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _summary_exists(self) -> bool:
        try:
            self.spark.read.schema(SUMMARY_SCHEMA).parquet(f"{self.location}/{SUMMARY}")
            return True
        except AnalysisException:
            return False

    def _write_summary(self, rows: DataFrame, generation: int) -> None:
        """Append rows to the summary; a commit is all or nothing, and no file is ever replaced."""
        (rows.select("market_pair_id", "timeframe", "last_open_time", "max_id",
                     F.lit(generation).cast("bigint").alias("generation"))
         .write.mode("append").parquet(f"{self.location}/{SUMMARY}"))

    def _summary_files(self) -> DataFrame:
        return self.spark.read.schema(SUMMARY_SCHEMA).parquet(f"{self.location}/{SUMMARY}")

    def _generation(self) -> int:
        return self._summary_files().agg(F.max("generation")).first()[0] or 0

    def start_summary(self) -> None:
        """An empty bar summary, for a bar table created empty just now."""
        if not self._summary_exists():
            self._write_summary(self._generation_mark(), 0)

    def _generation_mark(self) -> DataFrame:
        """A row of nulls: it records a generation even when the bar table is empty."""
        return self.spark.createDataFrame([(None, None, None, None, None)], SUMMARY_SCHEMA)

    def reset_summary(self) -> None:
        """Start a new generation of the summary from the bar table; older ones no longer count."""
        generation = self._generation() + 1 if self._summary_exists() else 0
        rows = summarize_bars(self.read("ohlcv"))
        self._write_summary(rows.unionByName(self._generation_mark().drop("generation")), generation)

    def bar_summary(self) -> DataFrame:
        """Per pair and timeframe: ``last_open_time`` of its stored bars and the highest id given out.

        ``last_open_time`` is null where ids were claimed but no bars arrived,
        as after a write that failed.
        """
        if not self._summary_exists():
            self.reset_summary()
        current = self._summary_files().where(F.col("generation") == F.lit(self._generation()))
        return (current.where("market_pair_id is not null").groupBy("market_pair_id", "timeframe")
                .agg(F.max("last_open_time").alias("last_open_time"), F.max("max_id").alias("max_id")))

    def record_bars(self, bars: DataFrame) -> None:
        """Note in the summary that these bars are stored."""
        held = bars.groupBy("market_pair_id", "timeframe").agg(F.max("open_time").alias("last_open_time"))
        self._write_summary(held.withColumn("max_id", F.lit(None).cast("bigint")), self._generation())

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows to a stored table; bars go to month folders, sorted by pair and time."""
        declared = self.stored_schema(name)
        if name == "ohlcv":
            if not self._summary_exists():
                self.reset_summary()
            # Ids are claimed before the write and bars recorded after it, so that a failed
            # write neither hides missing bars nor lets ids be given out twice.
            claimed = summarize_bars(df).withColumn("last_open_time", F.lit(None).cast("timestamp"))
            self._write_summary(claimed, self._generation())
            rows = df.withColumn(schemas.OPEN_MONTH, F.trunc(F.col("open_time"), "month"))
            rows = rows.select(*declared.fieldNames())
            # Range partitioning splits a hot pair's month over several files by time.
            order = [schemas.OPEN_MONTH, "market_pair_id", "timeframe", "open_time"]
            (rows.repartitionByRange(*order).sortWithinPartitions(*order)
             .write.mode("append").partitionBy(schemas.OPEN_MONTH).parquet(self.path(name)))
            self.record_bars(df)
        else:
            df.select(*declared.fieldNames()).write.mode("append").parquet(self.path(name))

    def _rename(self, source: str, target: str) -> None:
        """Move a folder within the store, creating the target's parent."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        fs = path(source).getFileSystem(self.spark._jsc.hadoopConfiguration())
        fs.mkdirs(path(target).getParent())
        if not fs.rename(path(source), path(target)):
            raise OSError(f"could not move {source} to {target}")

    def replace(self, staged: str, name: str) -> None:
        """Put the written folder ``staged`` in the place of ``name``, a table or one month of bars.

        The old folder waits under ``_replacing`` until the new one is in place, then
        stays under ``_replaced``. Only a folder still waiting was left by a replacement
        that broke off; the next store opened here puts it back if its place is empty.
        """
        if not self._is_there(self.path(name)):
            self._rename(staged, self.path(name))
            return
        waiting = f"_replacing/{uuid.uuid4().hex}/{name}"
        self._rename(self.path(name), self.path(waiting))
        self._rename(staged, self.path(name))
        self._rename(self.path(waiting), self.path(waiting.replace("_replacing", "_replaced", 1)))

    def _is_there(self, folder: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def _restore(self) -> None:
        """End replacements that broke off: put the old folder back, or aside if the new one is in place."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        fs = path(self.location).getFileSystem(self.spark._jsc.hadoopConfiguration())
        for pattern in ("market_pairs", f"ohlcv/{schemas.OPEN_MONTH}=*", f"rollups/{schemas.OPEN_MONTH}=*"):
            for old in fs.globStatus(path(f"{self.location}/_replacing/*/{pattern}")) or []:
                found = old.getPath().toString()
                batch, name = found.split("/_replacing/")[1].split("/", 1)
                done = fs.exists(path(self.path(name)))
                self._rename(found, self.path(f"_replaced/{batch}/{name}" if done else name))

    def write_months(self, rows: DataFrame, name: str, folder: str | None = None) -> None:
        """Write rows that carry their month to a new folder (that of table ``name`` by default), one part per month."""
        order = [schemas.OPEN_MONTH, "market_pair_id", "timeframe", "open_time"]
        (rows.select(*self.stored_schema(name).fieldNames()).repartitionByRange(*order).sortWithinPartitions(*order)
         .write.partitionBy(schemas.OPEN_MONTH).parquet(folder or self.path(name)))

    def replace_months(self, rows: DataFrame, job: str, name: str = "ohlcv") -> None:
        """Replace the months that ``rows`` open in by exactly these rows, one month at a time."""
        staged = f"{self.location}/_loads/{job}/{uuid.uuid4().hex}"
        self.write_months(rows, name, staged)
        months = self.spark.read.schema(self.stored_schema(name)).parquet(staged).select(schemas.OPEN_MONTH).distinct()
        for month in sorted(str(r[0]) for r in months.collect()):
            folder = f"{schemas.OPEN_MONTH}={month}"
            self.replace(f"{staged}/{folder}", f"{name}/{folder}")

    def append_log(self, df: DataFrame, name: str) -> None:
        """Append rows to a side table (rejects, quarantine, violations) under ``_logs``."""
        df.write.mode("append").parquet(f"{self.location}/_logs/{name}")

    def read_log(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.location}/_logs/{name}")
