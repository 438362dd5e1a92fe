"""Steps that several document jobs share: reading tables, staging results, splits by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.session import run_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder `root`."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def staged(df: DataFrame, name: str, *by: str, reader: SparkSession | None = None, **options: str) -> DataFrame:
    """The frame written once to the cluster's shared folder and read back, which cuts its lineage.

    Columns in `by` partition the stored table; `options` are the Parquet writer's. The result belongs to
    the session `reader`, or else to the frame's own.
    """
    path = run_dir(df.sparkSession, name)
    df.write.options(**options).partitionBy(*by).parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)


def in_split(key: str, folds: int, fold: int) -> Column:
    """True for rows whose key, as text, has a CRC-32 with remainder `fold`; a null key is in no split."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, the cluster's setting for the size of one task."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
