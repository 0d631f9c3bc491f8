"""Scans of the stored tables and landed payloads, always with a declared schema."""

from __future__ import annotations

import datetime as dt

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketframe import schemas
from marketframe.functions.columns import ts_lit
from marketframe.session import ensure_utc


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    """Raise when the columns or types found differ from the declared ones.

    Nullability is not compared: Parquet stores every column as nullable and
    the not-null rules are checked as data (see ``check_constraints``).
    """
    declared_cols = dict(_shape(declared))
    found_cols = dict(_shape(found))
    problems = []
    for name, dtype in declared_cols.items():
        if name not in found_cols:
            problems.append(f"missing column {name}")
        elif found_cols[name] != dtype:
            problems.append(f"column {name} is {found_cols[name]}, declared {dtype}")
    for name in found_cols:
        if name not in declared_cols:
            problems.append(f"unexpected column {name}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def scan_table(spark: SparkSession, path: str, name: str, strict: bool = True) -> DataFrame:
    """Read one stored table or payload at ``path`` with its declared schema.

    With ``strict`` the Parquet footer schema is compared with the declared
    one first, so a file written with other types fails loudly instead of
    being reinterpreted. The scan itself always uses the declared schema, so
    no column type comes from inference.
    """
    ensure_utc(spark)
    declared = schemas.ALL_TABLES[name]
    if not strict:
        # A month-partitioned bar table still yields its open_month column:
        # Spark appends partition columns discovered from the folder names.
        return spark.read.schema(declared).parquet(path)
    stored = declared
    footer = spark.read.option("mergeSchema", True).parquet(path).schema
    if name == "ohlcv" and schemas.OPEN_MONTH in footer.fieldNames():
        stored = schemas.OHLCV_STORED
    check_schema(footer, stored, f"{name} at {path}")
    return spark.read.schema(stored).parquet(path)


def scan_bars(spark: SparkSession, path: str) -> DataFrame:
    """Every stored bar with the declared column types, partition column dropped."""
    bars = scan_table(spark, path, "ohlcv", strict=True)
    return bars.select(*schemas.OHLCV.fieldNames())


@dataclass(frozen=True)
class MarketTables:
    """The four stored tables, as DataFrames."""

    exchanges: DataFrame
    cryptocurrencies: DataFrame
    market_pairs: DataFrame
    ohlcv: DataFrame

    def with_bars(self, ohlcv: DataFrame) -> "MarketTables":
        return MarketTables(self.exchanges, self.cryptocurrencies, self.market_pairs, ohlcv)


def read_tables(spark: SparkSession, folder: str, suffix: str = ".parquet",
                strict: bool = True) -> MarketTables:
    """Read the four stored tables found as ``{folder}/{name}{suffix}``."""
    def scan(name):
        return scan_table(spark, f"{folder}/{name}{suffix}", name, strict=strict)

    return MarketTables(scan("exchanges"), scan("cryptocurrencies"), scan("market_pairs"),
                        scan("ohlcv"))


def read_payload(spark: SparkSession, folder: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """Read a landed payload table: listings or kline responses."""
    return scan_table(spark, f"{folder}/{name}{suffix}", name)


def scan_jdbc(spark: SparkSession, url: str, name: str, properties: dict | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read one stored table from a database over JDBC, cast to its declared schema.

    With ``num_partitions`` the read is split on ``id`` ranges, so a large
    bar table is fetched by many tasks rather than through one connection.
    A column the table lacks fails the read.
    """
    ensure_utc(spark)
    declared = schemas.ALL_TABLES[name]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if num_partitions:
        bounds = (spark.read.format("jdbc").option("url", url)
                  .option("query", f"SELECT min(id) AS lo, max(id) AS hi FROM {name}"))
        for k, v in (properties or {}).items():
            bounds = bounds.option(k, v)
        lo, hi = bounds.load().first()
        reader = (reader.option("partitionColumn", "id").option("lowerBound", lo or 0)
                  .option("upperBound", (hi or 0) + 1).option("numPartitions", num_partitions))
    raw = reader.load()
    missing = [f.name for f in declared.fields if f.name not in raw.columns]
    if missing:
        raise SchemaMismatch(f"{name} over JDBC lacks {missing}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def append_jdbc(df: DataFrame, url: str, name: str, properties: dict | None = None) -> None:
    """Append rows to a database table over JDBC in batched inserts, one connection per task."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", name).mode("append")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def _day(value) -> Column:
    """The UTC day of a date, text or datetime bound, whatever the host's time zone."""
    return (ts_lit(value) if isinstance(value, dt.datetime) else F.lit(value)).cast("date")


def prune_months(bars: DataFrame, start=None, end=None) -> DataFrame:
    """Add ``open_month`` bounds matching an ``open_time`` range, when the table has them.

    Stored bar tables are partitioned by month; the extra predicate lets the
    scan skip whole month folders. Tables without the column pass unchanged.
    """
    if schemas.OPEN_MONTH not in bars.columns:
        return bars
    if start is not None:
        bars = bars.where(F.col(schemas.OPEN_MONTH) >= F.trunc(_day(start), "month"))
    if end is not None:
        bars = bars.where(F.col(schemas.OPEN_MONTH) <= F.trunc(_day(end), "month"))
    return bars
