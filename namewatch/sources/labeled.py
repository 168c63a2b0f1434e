"""Parsers of labelled-name and score-name files, on a line table.

Three readers with different rules exist because the files are consumed
three ways: the strict positional reader used for training and testing, a
lenient reader that normalises labels, and the reader of name lists to
score.  None of them quotes or unquotes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namewatch import CLASS_NAMES
from namewatch.functions.names import label_id, lenient_label
from namewatch.sources.lines import strip_cr

HEADER_NAMES = ["domain", "Domain", "query"]
"""First fields that mark the first non-empty line of a score file as a header."""


def parse_labeled_strict(lines: DataFrame) -> DataFrame:
    """Positional ``domain,label`` reading.

    Line 1 of each file is dropped whatever it holds (a headerless file
    loses its first name).  One trailing ``\\r`` is removed.  ``domain`` is
    the text before the first comma (the whole line if none) and ``label``
    everything after it, further commas included (empty if no comma).
    Blank lines give a row with two empty strings.
    """
    t = lines.filter(F.col("line_no") != 1).select(
        "file_name", "line_no", strip_cr("line").alias("_t"))
    return t.select(
        "file_name",
        "line_no",
        F.substring_index(F.col("_t"), ",", 1).alias("domain"),
        F.when(F.instr(F.col("_t"), ",") > 0, F.expr("substring(_t, instr(_t, ',') + 1)"))
        .otherwise(F.lit("")).alias("label"),
    )


def parse_labeled_lenient(lines: DataFrame) -> DataFrame:
    """Lenient reading: keep lines with exactly one comma whose label,
    lower-cased and trimmed, is a class name (this also drops headers).
    The domain is kept as written, possibly empty."""
    t = lines.select("file_name", "line_no", strip_cr("line").alias("_t"))
    parts = F.split(F.col("_t"), ",", -1)
    kept = t.filter(F.size(parts) == 2).select(
        "file_name", "line_no",
        parts.getItem(0).alias("domain"),
        lenient_label(parts.getItem(1)).alias("label"),
    )
    return kept.filter(F.col("label").isin(CLASS_NAMES)).withColumn("label_id", label_id("label"))


def parse_score_names(lines: DataFrame, header_after_unnamed: bool = True) -> DataFrame:
    """Names to score: the first field of each line.

    In each file the first line with a non-empty name is a header, and
    dropped, only if that name is ``domain``, ``Domain`` or ``query``.
    Without ``header_after_unnamed`` only the first non-empty line can be one,
    even if its name is empty.  Lines with an empty name are dropped.  Names
    are not trimmed.
    """
    rows = lines.select("file_name", "line_no", strip_cr("line").alias("line")).filter(F.col("line") != "")
    rows = rows.select("file_name", "line_no", F.substring_index("line", ",", 1).alias("domain"))
    named = rows.filter(F.col("domain") != "")
    first = (named if header_after_unnamed else rows).groupBy("file_name").agg(
        F.min_by(F.struct("line_no", "domain"), F.col("line_no")).alias("_first"))
    headers = first.filter(F.col("_first.domain").isin(HEADER_NAMES)).select(
        "file_name", F.col("_first.line_no").alias("line_no"))
    return named.join(headers, ["file_name", "line_no"], "left_anti")


def validate_labeled_rows(strict: DataFrame) -> DataFrame:
    """Tag strictly read rows: ``empty`` when the raw domain or label is
    empty, else ``unknown_label`` when the label is not exactly a class
    name, else NULL (accepted).  A domain that cleans to empty is accepted."""
    lid = label_id("label")
    return strict.withColumn("label_id", lid).withColumn(
        "reject_reason",
        F.when((F.col("domain") == "") | (F.col("label") == ""), F.lit("empty"))
        .when(F.col("label_id") == -1, F.lit("unknown_label"))
        .otherwise(F.lit(None).cast("string")),
    )
