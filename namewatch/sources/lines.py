"""Text files as a table of numbered lines ``(file_name, line_no, line)``.

Delivered name files are plain text.  Every reader in
:mod:`namewatch.sources.labeled` works on this line table, whether it came
from :func:`read_text_lines` or was stored as a table already.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def strip_cr(line: str = "line"):
    """Remove one trailing carriage return (files written with CRLF)."""
    return F.regexp_replace(F.col(line), r"\r\z", "")


def read_text_lines(spark: SparkSession, path: str | list[str], root: str | None = None) -> DataFrame:
    """Read text files into ``(file_name, line_no, line)``.

    Lines are split on line feeds only, so a CRLF line keeps its ``\\r``
    (see :func:`strip_cr`).  Blank lines are kept.  ``line_no`` is the
    1-based position in the file, found without sorting a whole file in one
    task: each split of a file is read by one task in order, so a row's
    position in its split is its ``monotonically_increasing_id`` minus the
    split's smallest id, and splits are placed by a running count over the
    small per-split table.  ``file_name`` is the path relative to ``root``
    (default: the full path).
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("mid"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.min("mid").alias("first_mid"), F.count(F.lit(1)).alias("n"))
    by_file = Window.partitionBy("file_path").orderBy("block_start")
    blocks = blocks.withColumn(
        "offset", F.coalesce(F.sum("n").over(by_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = raw.join(blocks.select("file_path", "block_start", "first_mid", "offset"),
                        ["file_path", "block_start"])
    name = name_below(root, F.col("file_path")) if root else F.col("file_path")
    return numbered.select(
        name.alias("file_name"),
        (F.col("offset") + F.col("mid") - F.col("first_mid") + 1).cast("int").alias("line_no"),
        "line",
    )


def decoded(address: str | Column) -> Column:
    """A file's path from the encoded address that Spark gives for it."""
    return F.url_decode(F.replace(address, F.lit("+"), F.lit("%2B")))


def name_below(root: str, address: Column) -> Column:
    """A file's path below ``root``, from its encoded address."""
    prefix = root.removeprefix("file://").removeprefix("file:").rstrip("/") + "/"
    return F.regexp_replace(decoded(address), "^.*?" + re.escape(prefix), "")


def lines_under(lines: DataFrame, *prefixes: str) -> DataFrame:
    """Lines of files whose name starts with any of ``prefixes``; the
    condition reaches the Parquet scan as a pushed-down filter."""
    cond = None
    for p in prefixes:
        c = F.col("file_name").startswith(p)
        cond = c if cond is None else (cond | c)
    return lines.filter(cond) if cond is not None else lines
