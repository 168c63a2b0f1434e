"""Intermediate tables of the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.session import scratch_path, ship_package

MAX_BROADCAST_ROWS = 500_000
"""Most short rows that are sent to every executor; a larger side is shuffled."""


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no more than
    the tasks it was running, and values such as partition numbers are fixed.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels no model may learn."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def broadcast_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Send a join side of known size to all executors if it is small."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package at hand in the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)
