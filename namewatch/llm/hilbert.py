"""Sharding documents along a Hilbert curve over their metadata.

Several metadata columns are quantised into equally filled steps, each row gets
the index of its cell on a Hilbert curve through that grid, and the rows,
sorted by index, are cut into runs of equal length.  Neighbours on the curve are
neighbours in every column, so each shard covers a small range of each, and a
reader that filters on any of the columns can skip most shards by the minimum
and maximum values that Parquet keeps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from namewatch.llm.tables import written

BITS = 5
"""Bits for each column: 2^5 steps."""


def curve_steps(n_dims: int) -> tuple[list[int], list[int]]:
    """The curve as a state machine: for each state and corner of a cell, the
    corner's place on the curve and the state inside it.

    A state is an entry corner and an axis; entry ``(state * 2^n + corner)``.
    """
    size = 1 << n_dims
    turn = lambda x, k: ((x << k) | (x >> (n_dims - k))) & (size - 1)
    ones = lambda x: ((x + 1) & ~x).bit_length() - 1
    gray = lambda x: x ^ (x >> 1)
    place_of = {gray(w): w for w in range(size)}
    places, states = [], []
    for state in range(size * n_dims):
        entry, axis = divmod(state, n_dims)
        for corner in range(size):
            place = place_of[turn(corner ^ entry, (n_dims - axis - 1) % n_dims)]
            into = gray(2 * ((place - 1) // 2)) if place else 0
            along = 0 if not place else ones(place if place % 2 else place - 1)
            places.append(place)
            states.append((entry ^ turn(into, (axis + 1) % n_dims)) * n_dims + (axis + along + 1) % n_dims)
    return places, states


def hilbert_index(dims: list[Column], bits: int = BITS) -> Column:
    """Index on the Hilbert curve of a cell given by whole numbers below 2^bits."""
    size = 1 << len(dims)
    places, states = (F.array(*[F.lit(x) for x in xs]) for xs in curve_steps(len(dims)))

    def step(acc: Column, level: Column) -> Column:
        corner = reduce(lambda a, b: a + b, (
            F.call_function("shiftright", d.cast("int"), level).bitwiseAND(F.lit(1)) * (1 << k)
            for k, d in enumerate(dims)))
        at = acc["state"] * size + corner
        return F.struct(F.get(states, at).alias("state"),
                        (acc["index"] * size + F.get(places, at)).alias("index"))

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index"))
    levels = F.array(*[F.lit(k) for k in reversed(range(bits))])
    return F.aggregate(levels, start, step)["index"]


def _sort_value(df: DataFrame, column: str, prefix: int) -> Column:
    """A number that sorts as the column does; for text, from the six
    characters after the prefix that all values share."""
    if isinstance(df.schema[column].dataType, T.StringType):
        digits = F.substring(F.hex(F.substring(df[column], prefix + 1, 6)), 1, 12)
        return F.conv(F.rpad(digits, 12, "0"), 16, 10).cast("double")
    return df[column].cast("double")


def quantised(df: DataFrame, columns: list[str], bits: int = BITS) -> list[Column]:
    """Each column's step, 0 to 2^bits - 1, steps holding about as many rows
    each.  A value never falls into two steps; null falls into step 0."""
    text = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    prefixes = dict.fromkeys(columns, 0)
    if text:
        ends = df.agg(*[f(df[c]).alias(f"{f.__name__}_{i}") for i, c in enumerate(text) for f in (F.min, F.max)]).first()
        for i, c in enumerate(text):
            low, high = ends[f"min_{i}"] or "", ends[f"max_{i}"] or ""
            prefixes[c] = next((k for k, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    values = [_sort_value(df, c, prefixes[c]) for c in columns]
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(v, shares, 10_000).alias(f"cuts_{i}") for i, v in enumerate(values)]).first()
    return [_step(v, sorted(set(cuts[f"cuts_{i}"] or []))) for i, v in enumerate(values)]


def _step(value: Column, limits: list[float]) -> Column:
    """The number of limits below a value; 0 for null."""
    below = F.filter(F.array(*[F.lit(x) for x in limits]).cast("array<double>"), lambda x: x < value)
    return F.when(value.isNull(), 0).otherwise(F.size(below))


def hilbert_shards(docs: DataFrame, n_shards: int, columns: list[str], id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Deal all documents into shards of equal row counts (at most one apart).

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text
    plus 8), ``text_crc32``, ``curve_index``, ``shard`` from 0 and ``slot``
    from 0 within the shard without gaps.  Rows of one cell are sorted by the
    text's checksum, so copies with equal metadata lie side by side.

    A null text counts as empty; null metadata falls into the lowest step;
    repeated rows each get a slot; an empty table gives an empty result.  Other
    columns are not returned, so their names cannot clash.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    rows = written(docs.select(
        docs[id_column].alias("id"), (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"), hilbert_index(quantised(docs, columns)).alias("curve_index")), "curve")
    order = ["curve_index", "text_crc32", "id"]
    # The id function counts rows within each sorted partition, in its lower 33 bits.
    sorted_rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("place", F.monotonically_increasing_id()), "curve-order")
    part = F.call_function("shiftright", F.col("place"), F.lit(33))
    counts = sorted_rows.groupBy(part.alias("part")).count().orderBy("part").collect()
    total, before = 0, {}
    for part_id, n in counts:
        before[part_id] = total
        total += n
    if not total:
        return sorted_rows.select(F.col("id").alias(id_column), "size", "text_crc32", "curve_index",
                                  F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    starts = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    place = starts[part] + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    shard = F.expr(f"(place * {n_shards}L) div {total}L")
    first = F.expr(f"(shard * {total}L + {n_shards - 1}L) div {n_shards}L")
    return (sorted_rows.withColumn("place", place).withColumn("shard", shard)
            .select(F.col("id").alias(id_column), "size", "text_crc32", "curve_index",
                    F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot")))


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write the documents as one folder ``shard=N`` per shard, in slot order.

    The id must be unique.  A document's own column named ``shard`` or
    ``slot`` is replaced.
    """
    places = shards.select(F.col(id_column), "shard", "slot")
    rows = docs.drop("shard", "slot").join(places, id_column)
    (rows.repartition("shard").sortWithinPartitions("shard", "slot").drop("slot")
     .write.partitionBy("shard").parquet(path))
