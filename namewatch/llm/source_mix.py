"""Mixing sources to target weights by repeating or leaving out documents.

Each document gets a copy number, its source's target over its source's size.
The whole part is taken as it is.  What is left, a probability, is rounded by the
pivotal method (Deville and Tille 1998; weighted as in Gandhi et al. 2006): two
documents trade probability, one taking as many words as the other gives, until
one of them is certain, so a source's words never change.  Blocks of documents are
folded this way side by side.  Each leaves one document undecided, and these
are folded again, up to one for each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namewatch.llm.tables import broadcast_small, written

BLOCK = 64
"""Documents folded together, on average."""


def source_targets(sizes: DataFrame, weights: list[int], most: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has a row per ``source`` with its ``source_size``.  Sources in the order
    of their names, null last, weigh ``weights``, repeating, and share the size of all.
    No target exceeds ``most`` times its source's size; the excess is shared by
    weight among the others.  So a target is the lesser of its limit and its weight
    times a level that all sources have in common.
    """
    everything = Window.partitionBy()  # a row per source
    place = F.row_number().over(everything.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    rows = sizes.withColumns({"weight": F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))),
                              "limit": most * F.col("source_size")})
    rows = rows.withColumn("fills_at", F.col("limit") / F.col("weight"))
    by_level = everything.orderBy("fills_at", F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    # The level if just the sources before this one were full; the true one is the highest of these.
    level = left / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return rows.select(*sizes.columns, F.least("limit", F.col("weight") * F.col("level")).alias("target"))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _snapped(p: Column) -> Column:
    return F.when(p < 1e-9, 0.0).when(p > 1 - 1e-9, 1.0).otherwise(p)


def _trade(a: Column, b: Column) -> Column:
    """Trade words between two documents until one is certain: the certain one first."""
    def moved(t: Column) -> Column:
        item = lambda x, p: F.struct(x["draw"].alias("draw"), x["id"].alias("id"), x["size"].alias("size"),
                                     x["copies"].alias("copies"), _snapped(p).alias("p"))
        pair = F.struct(item(a, a["p"] + t / a["size"]).alias("a"), item(b, b["p"] - t / b["size"]).alias("b"))
        return _let(pair, lambda x: F.when(x["a"]["p"].isin(0.0, 1.0), F.array(x["a"], x["b"])).otherwise(F.array(x["b"], x["a"])))

    up = F.least((1 - a["p"]) * a["size"], b["p"] * b["size"])
    down = F.least(a["p"] * a["size"], (1 - b["p"]) * b["size"])
    draw = F.pmod(F.xxhash64(a["draw"], b["draw"]), F.lit(1 << 52)) / F.lit(float(1 << 52))
    # Up with the chance that keeps every document's expected probability.
    return _let(F.struct(up.alias("up"), down.alias("down")), lambda x: _let(
        F.when(draw * (x["up"] + x["down"]) < x["down"], x["up"]).otherwise(-x["down"]), moved))


def _folded(items: DataFrame) -> DataFrame:
    """Fold each source's blocks: ``settled`` documents, and one ``open`` for each block."""
    blocks = items.groupBy("source", "block").agg(F.array_sort(F.collect_list("item")).alias("items"))
    kind = items.schema["item"].dataType.simpleString()

    def step(acc: Column, x: Column) -> Column:
        return _let(_trade(acc["open"], x), lambda pair: F.struct(
            F.concat(acc["settled"], F.array(pair[0])).alias("settled"), pair[1].alias("open")))

    start = F.struct(F.array().cast(f"array<{kind}>").alias("settled"), F.get("items", F.lit(0)).alias("open"))
    rest = F.slice("items", F.lit(2), F.size("items"))
    return blocks.select("source", "block", F.aggregate(rest, start, step).alias("fold")).select("source", "block", "fold.*")


def mix_sources(docs: DataFrame, weights: list[int], most: int = 3, seed: int = 0, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often a mix of the sources takes each document.

    Returns one row per input row: the id, ``size`` in words, ``source_size`` and
    ``target`` of its source (see :func:`source_targets`) and ``copies``, at most
    ``most``.  The words taken from a source differ from its target by at most half a
    document.  A repeated run takes the same.

    A null or empty text has no words and is not taken.  Documents without a source
    form one source, the last.  Repeated rows are rounded one by one; texts count whole,
    however long; an empty table gives an empty result.  Other columns are not returned, so their
    names cannot clash.
    """
    words = F.regexp_count(F.coalesce(docs[text_column], F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    rows = written(docs.select(docs[id_column].alias("id"), docs[source_column].alias("source"), words.cast("long").alias("size")), "mix-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_rows"))
    sources = written(source_targets(sources, weights, most), "mix-targets")
    n_sources, largest = sources.agg(F.count(F.lit(1)), F.max("n_rows")).first()
    sources = broadcast_small(sources.withColumnRenamed("source", "s"), n_sources)
    same = F.col("source").eqNullSafe(F.col("s"))

    rows = rows.join(sources, same)
    share = F.least(F.try_divide("target", "source_size"), F.lit(float(most)))
    rows = rows.withColumn("share", F.when(F.col("size") > 0, share).otherwise(0.0))
    draw = F.xxhash64(F.lit(seed), "id")
    item = F.struct(draw.alias("draw"), "id", "size", F.floor("share").alias("copies"), _snapped(F.col("share") - F.floor("share")).alias("p"))
    rows = rows.select("source", item.alias("item"), F.pmod(draw, F.ceil(F.col("n_rows") / BLOCK)).alias("block"))

    certain = F.col("item.p").isin(0.0, 1.0)
    out, undecided = rows.where(certain).select("source", "item"), rows.where(~certain)
    blocks = largest or 0
    while blocks:
        folded = written(_folded(undecided), "mix-fold")
        out = out.unionByName(folded.select("source", F.explode("settled").alias("item")))
        undecided = folded.select("source", F.col("open").alias("item"), F.floor(F.col("block") / BLOCK).alias("block"))
        blocks = -(-blocks // BLOCK) if blocks > BLOCK else 0
    out = out.unionByName(undecided.select("source", "item"))
    # One document of each source is left; taken or not, the source is off by no more than half of it.
    return out.join(sources, same).select(F.col("item.id").alias(id_column), "item.size", "source_size", "target",
                      (F.col("item.copies") + (F.col("item.p") >= 0.5).cast("long")).alias("copies"))
