"""Writing job results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_result(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame that reads the written copy.

    Reading back the stored copy means later steps never recompute the job.
    """
    df.write.mode(mode).format(fmt).save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path)
