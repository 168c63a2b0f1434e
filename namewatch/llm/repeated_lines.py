"""Removing lines that many documents share, such as navigation and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.llm.tables import broadcast_small, written

SPACE = " \t\n\x0b\f\r"


def _line_hash(line: Column) -> Column:
    """128 bits of a line's key: no white space at the ends, A-Z as a-z."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    key = F.translate(F.trim(line, F.lit(SPACE)), upper, upper.lower())
    return F.struct(F.xxhash64(key).alias("h"), F.xxhash64(F.lit("line"), key).alias("g"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """Drop the lines found in many documents, except in the last one.

    A line is compared without white space at its ends and with A-Z as a-z.
    If it has at least ``min_chars`` characters then and stands in at least
    ``min_docs`` documents, it is dropped from all of them but the one with
    the largest id.  The other lines stay as they are, in their order.

    Returns the input's columns with the text replaced, and ``n_lines``
    (before dropping) and ``n_dropped``, which replace columns of these names.
    A null or empty text is one empty line and comes back empty.  Repeated
    rows count as one document.  An empty table gives an empty result.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    rows = docs.select(docs[id_column].alias("id"), F.struct("*").alias("row"), F.split(text, "\n").alias("lines"))
    found = (rows.select("id", F.posexplode("lines").alias("place", "line"))
             .where(F.char_length("line") >= min_chars)
             .where(F.char_length(F.trim(F.col("line"), F.lit(SPACE))) >= min_chars)
             .select("id", "place", _line_hash(F.col("line")).alias("key")))
    found = written(found, "lines")
    # Each document counts a line once; both steps combine within tasks before the shuffle.
    common = (found.select("key", "id").distinct().groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last"))
              .where(F.col("n") >= min_docs).select("key", "last"))
    common = written(common, "common-lines")
    dropped = (found.join(broadcast_small(common, common.count()), "key").where(~F.col("id").eqNullSafe(F.col("last")))
               .groupBy("id").agg(F.collect_set("place").alias("places")))
    dropped = written(dropped, "dropped-lines")
    n_places = dropped.agg(F.sum(F.size("places"))).first()[0] or 0
    kept = F.filter("lines", lambda line, i: ~F.array_contains("places", i))
    rest = F.when(F.col("places").isNull(), F.col("lines")).otherwise(kept)
    joined = (rows.join(broadcast_small(dropped, n_places), "id", "left")
              .select("row", F.size("lines").cast("long").alias("n_lines"), rest.alias("rest")))
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(
        *[F.array_join("rest", "\n").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in names],
        "n_lines", (F.col("n_lines") - F.size("rest")).alias("n_dropped"))
