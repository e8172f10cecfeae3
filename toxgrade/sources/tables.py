"""Reading the Parquet tables a job is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(path: str) -> str:
    """A path a file stream source accepts for ``path``.

    File stream sources watch folders; a single file is turned into a
    one-file glob so that it can be replayed as a stream as well.
    """
    if path.endswith("/") or "." not in path.rsplit("/", 1)[-1]:
        return path
    return f"{path[:-1]}[{path[-1]}]"
