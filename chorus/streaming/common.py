"""Stream sources, per-batch sinks and running a stream to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chorus.config import join_path, new_output_dir, path_kind


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch.

    A folder is watched as is.  A single file is turned into a glob that
    matches only that file, so its parent folder becomes the stream's base.
    """
    if path_kind(spark, path) == "file":
        head, _, tail = path.rstrip("/").rpartition("/")
        stem, dot, ext = tail.rpartition(".")
        return f"{head}/{stem}[.]{ext}" if dot else f"{head}/{tail}"
    return path


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path``, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def batch_folder(base: str, batch_id: int) -> str:
    """Folder that holds one micro-batch's output."""
    return join_path(base, f"batch_id={batch_id}")


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(base, batch_id))


def read_batches(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """All micro-batch folders under ``base`` with a ``batch_id`` column (empty if none)."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if path_kind(spark, base) != "dir":
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", base).parquet(base)


def latest_per_key(df: DataFrame, key: list[str], value_cols: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` for each key."""
    latest = F.max_by(F.struct(*value_cols), "batch_id").alias("_v")
    return df.groupBy(*key).agg(latest).select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def run_to_end(start: Callable[..., StreamingQuery], **kwargs) -> None:
    """Start a stream that processes all available input once, and wait for it."""
    query = start(available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def default_dirs(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    """``(out, checkpoint)`` folders, fresh ones under the work folder by default."""
    base = out or new_output_dir(spark, name)
    return base, checkpoint or join_path(base, "_checkpoint")


def start_query(df: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool, mode: str = "append", processing_time: str | None = None,
                name: str | None = None) -> StreamingQuery:
    """Start ``df`` with a foreachBatch sink and a checkpoint folder."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(process)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
