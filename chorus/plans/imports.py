"""Loading a user's own comment collection, so that the jobs can run on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.config import new_output_dir
from chorus.operators.search import project_fields
from chorus.sources.sinks import write_result
from chorus.sources.tables import COMMENTS, scan_comments


def import_collection(spark: SparkSession, path: str, fmt: str = "json", fields: list[str] | None = None,
                      out: str | None = None) -> DataFrame:
    """Load the collection at ``path`` with the wanted ``fields`` and write it as a table.

    A malformed record fails the job, and nothing is returned.  Equal records
    all stay.  To run the jobs on the collection, let ``out`` be
    ``<tables folder>/comments.parquet``.
    """
    fields = fields or COMMENTS.names
    unknown = sorted(set(fields) - set(COMMENTS.names))
    if unknown:
        raise ValueError(f"a comment has no field {', '.join(unknown)}")
    loaded = project_fields(scan_comments(spark, path, fmt, fields), fields)
    return write_result(loaded, out or new_output_dir(spark, "imported_comments"))
