"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Bars are bucketed into calendar days, weeks and months; those buckets are
    UTC buckets, so every job runs with a UTC session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage a batch write below this folder. It
    is read from the session and never invented here: on a cluster it must
    be a shared file system that survives the loss of any executor.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs "
            "that stage or checkpoint data"
        )
    return path
