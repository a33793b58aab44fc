"""Intermediate tables on the storage that all executors share, and Arrow helpers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fundwatch.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back.

    Later steps start from the files, so a lost executor repeats none of the work before them.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def values(column: pa.Array, step: int = 256) -> Iterator:
    """Python values of an Arrow column, a few rows at a time to keep memory low."""
    for at in range(0, len(column), step):
        yield from column.slice(at, step).to_pylist()
