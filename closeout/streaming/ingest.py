"""Streaming ingest of the event log and the fraud exports as files arrive.

Event rows go through Spark's file sink, whose commit log makes every micro-batch land
exactly once: a restart from the checkpoint neither loses nor repeats rows.

Fraud exports need each file's own header checked before its lines are bound by name,
which the file sink cannot do, so each micro-batch is written by `foreachBatch` into a
partition named after its batch id. A batch replayed after a failure overwrites its own
partition, which makes the writes idempotent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import (
    FLAG_KEPT_COLUMNS,
    FLAG_OPTIONAL_DROP_COLUMNS,
    FLAG_REQUIRED_DROP_COLUMNS,
    event_schema,
    flag_table_schema,
)
from ..sources.events import require_shard_date
from ..sources.fraud import flag_lines, typed_flags


def stream_files(spark: SparkSession, reader, path: str) -> DataFrame:
    """Stream Parquet files from `path`: a folder or glob of arriving files, or one file.

    A file stream watches a folder; a single-file table is streamed from its folder with
    a file-name filter, so no other file there is picked up.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        return reader.option("pathGlobFilter", jvm_path.getName()).parquet(jvm_path.getParent().toString())
    return reader.parquet(path)


def start_event_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Stream delivered event files from `source` into the shard-partitioned `table`.

    Late rows land in the shard named by their suffix, not in the current one. Rows are rebalanced
    over the shards first, as a writer sorts its task's rows and an arriving file can be large.
    """
    reader = spark.readStream.schema(event_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = require_shard_date(stream_files(spark, reader, source))
    writer = (rows.hint("rebalance", "platform", "shard_date").writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy("platform", "shard_date").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table)


def export_stream_schema() -> T.StructType:
    """Every column an export may carry, as text, plus its row order.

    Parquet binds columns by name, so a file lacking a column reads it as null here.
    Each micro-batch then reads its files by their own headers.
    """
    names = [*FLAG_KEPT_COLUMNS, *FLAG_REQUIRED_DROP_COLUMNS, *FLAG_OPTIONAL_DROP_COLUMNS]
    return T.StructType([T.StructField("row_seq", T.LongType())]
                        + [T.StructField(n, T.StringType()) for n in names])


def _flag_batch_writer(platform: str, table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # the files of one micro-batch: a short list, bounded by the trigger's file limit
        paths = [r[0] for r in batch.select(F.col("_metadata.file_path")).distinct().collect()]
        layouts: dict[tuple[str, ...], list[str]] = {}
        for path in paths:
            layouts.setdefault(tuple(spark.read.parquet(path).columns), []).append(path)
        if not layouts:
            return
        groups = [flag_lines({platform: spark.read.parquet(*group)}) for group in layouts.values()]
        out = typed_flags(reduce(DataFrame.unionByName, groups)).withColumn("ingest_batch", F.lit(batch_id).cast("long"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("platform", "ingest_batch").parquet(table))

    return write


def start_flag_ingest(spark: SparkSession, platform: str, source: str, table: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Stream one app's export files from `source` into the typed flag `table`."""
    reader = spark.readStream.schema(export_stream_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = stream_files(spark, reader, source).select("*", "_metadata")
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_flag_batch_writer(platform, table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_streamed_flags(spark: SparkSession, table: str) -> DataFrame:
    """The flag table written by the flag stream, without its batch partitions."""
    schema = flag_table_schema().add("ingest_batch", "long")
    return spark.read.schema(schema).parquet(table).drop("ingest_batch")
