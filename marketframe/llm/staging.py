"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.session import checkpoint_root


def _written(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/staged/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path), path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Cuts lineage so that later steps survive lost executors without computing
    the input again. The folder is new for each call and goes when the Spark
    driver ends.
    """
    return _written(df, name)[0]


@contextmanager
def passing() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a ``staged`` for tables that only steps inside the ``with`` block read; the block's end removes them.

    What the block leaves behind must itself be written before the end.
    """
    folders = []

    def stage(df: DataFrame, name: str) -> DataFrame:
        found, path = _written(df, name)
        folders.append((df.sparkSession, path))
        return found

    yield stage
    for spark, path in folders:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def narrow(docs: DataFrame, *columns: str) -> DataFrame:
    """Only the named columns, so that others, whatever their names, cannot clash with an operator's own."""
    return docs.select(*[docs[c] for c in columns])


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def perhaps_in(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in the column ``wanted``, and a few others, without moving any of ``df``.

    Each wanted value sets one of 2 ** 25 bits. Only these, half a million numbers at
    most, go to all tasks; a later join drops the rows that got through by chance.
    """
    place = lambda name: (F.expr(f"cast(shiftright(xxhash64(`{name}`), 45) as int)"), F.expr(f"shiftleft(1L, cast(xxhash64(`{name}`) & 63 as int))"))
    slot, bits = unused(df, "slot"), unused(df, "bits")
    own_slot, own_bit = place(wanted.columns[0])
    table = wanted.select(own_slot.alias(slot), own_bit.alias(bits)).groupBy(slot).agg(F.bit_or(bits).alias(bits))
    at, bit = place(column)
    return df.withColumn(f"{slot}_", at).join(F.broadcast(table.withColumnRenamed(slot, f"{slot}_")), f"{slot}_").where(F.col(bits).bitwiseAND(bit) != 0).select(df.columns)
