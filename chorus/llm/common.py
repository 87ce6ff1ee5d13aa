"""Helpers shared by the operators: written intermediate tables and Python-task batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chorus.config import new_output_dir
from chorus.sources.tables import table_path

SLICE_ROWS = 1000


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table as it is, without a declared schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and several later uses share one computation.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``SLICE_ROWS`` rows, so that few texts at a time become Python objects."""
    return (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, b.num_rows, SLICE_ROWS))


def map_frames(df: DataFrame, f: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``mapInPandas`` that keeps integers exact in columns that hold nulls."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in f(b.to_pandas(integer_object_nulls=True) for b in slices(batches)):
            yield from pa.Table.from_pandas(frame, schema=target, preserve_index=False).to_batches()

    return df.mapInArrow(run, schema)


def map_batches(df: DataFrame, f: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``map_frames`` for a function of one batch."""
    return map_frames(df, lambda frames: map(f, frames), schema)


def judge_batches(df: DataFrame, carry: list[str], inputs: list[str],
                  f: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """The columns of ``schema`` that ``f`` makes of each batch's ``inputs``, next to a struct ``doc`` of ``carry``.

    The carried columns pass through as they are, so a filter on the new ones
    needs no join, and their names can't clash.
    """
    packed = df.select(F.struct(*carry).alias("doc"), *inputs)
    made = StructType.fromDDL(schema)
    target = to_arrow_schema(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            frame = f(batch.select(inputs).to_pandas(integer_object_nulls=True))
            new = pa.RecordBatch.from_pandas(frame, schema=target, preserve_index=False)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *new.columns], names=["doc", *target.names])

    return packed.mapInArrow(run, StructType([packed.schema["doc"], *made]))
