"""Finding short benchmark texts inside long documents.

An item counts as leaked when at least four fifths of its five-word shingles
stand in the document.  A plain MinHash signature cannot find a short item in a
long document, because the two sets differ so much in size.  So documents
are partitioned by size, and each partition has its own number of MinHash
bins, about two for each shingle of its documents: a document's sketch holds
the smallest hash of each bin.  Items are sketched with the bins of every
partition and meet the documents' sketches in one join; the pairs found are
then settled by their exact shingle sets.  An item of few shingles could miss
every sketch, so these meet all shingles of the documents instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.llm.tables import broadcast_small, written

WIDTH = 5
FEW_SHINGLES = 10
"""Items with fewer shingles are not looked for by sketches."""


def shingle_set(text: Column) -> Column:
    """Sorted distinct hashes of a text's runs of five words, in lower case; with
    fewer words, of all of them together."""
    spaced = F.lower(F.coalesce(text, F.lit("")))
    for mark in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(mark), F.lit(" "))
    hashes = F.transform(F.array_remove(F.split(spaced, " "), ""), lambda w: F.xxhash64(w))
    runs = F.transform(F.array(hashes), lambda h: F.when(F.size(h) >= WIDTH, F.slice(
        F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WIDTH)])),
        F.lit(1), F.size(h) - (WIDTH - 1))).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<long>")))[0]
    return F.sort_array(F.array_distinct(runs))


def size_partition(n_shingles: Column) -> Column:
    """Sets of up to 2^p shingles, and more than half as many, are in partition p."""
    return F.ceil(F.log2(F.greatest(n_shingles, F.lit(1)))).cast("int")


def bin_minima(shingles: Column, partition: Column) -> Column:
    """The smallest hash in each of 2^(partition + 1) equal ranges of a sorted set."""
    bits = 63 - partition
    bin_of = lambda h: F.call_function("shiftright", h, bits)
    return F.transform(F.array(shingles), lambda s: F.filter(
        s, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(s, i - 1)))))[0]


def benchmark_leaks(docs: DataFrame, items: DataFrame, least_share: float = 0.8, id_column: str = "doc_id",
                    text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns the document's id, the item's id and ``containment``, the share of
    the item's distinct five-word shingles that the document holds, at least
    ``least_share``.  White space and letter case make no difference.

    A text of fewer than five words is one shingle as a whole, found in documents
    that say just that.  Texts that are null or have no words hold nothing and are
    contained in nothing; texts count whole, however long.  Repeated items or documents with equal ids count as
    one.  An empty table on either side gives an empty result.  Other columns are
    not returned, so their names cannot clash.
    """
    wanted = written(items.select(items[item_id].alias("item"), shingle_set(items[item_text]).alias("item_set"))
                     .where(F.size("item_set") > 0).dropDuplicates(["item", "item_set"]), "benchmark-sets")
    sketches = docs.select(docs[id_column].alias("id"), shingle_set(docs[text_column]).alias("shingles"))
    sketches = sketches.select("id", "shingles", size_partition(F.size("shingles")).alias("part"))
    posted = sketches.select("id", "part", F.explode(bin_minima(F.col("shingles"), F.col("part"))).alias("hash"))

    few = F.size("item_set") < FEW_SHINGLES
    n_items = wanted.agg(F.sum(F.size("item_set")), F.sum(F.when(few, F.size("item_set")))).first()
    if not n_items[0]:
        return docs.select(docs[id_column], F.lit(None).cast(items.schema[item_id].dataType).alias(item_id),
                           F.lit(None).cast("double").alias("containment")).limit(0)
    # A document in partition p has at most 2^p shingles, so it can hold items up to a size.
    parts = F.explode(F.sequence(F.lit(0), F.lit(40))).alias("part")
    queries = (wanted.where(~few).select("item", "item_set", parts)
               .where(F.pow(F.lit(2.0), F.col("part")) >= least_share * F.size("item_set"))
               .select("item", "part", F.size("item_set").alias("item_size"),
                       F.explode(bin_minima(F.col("item_set"), F.col("part"))).alias("hash")))
    found = (posted.join(broadcast_small(queries, n_items[0] * 41), ["part", "hash"])
             .groupBy("id", "item").agg(F.count("*").alias("n"), F.first("item_size").alias("item_size"))
             .where(F.col("n") >= 0.2 * F.col("item_size")).select("id", "item"))
    if n_items[1]:
        short = wanted.where(few).select("item", F.size("item_set").alias("item_size"), F.explode("item_set").alias("hash"))
        found = found.union(
            sketches.select("id", F.explode("shingles").alias("hash")).join(broadcast_small(short, n_items[1]), "hash")
            .groupBy("id", "item").agg(F.count("*").alias("n"), F.min("item_size").alias("item_size"))
            .where(F.col("n") >= least_share * F.col("item_size")).select("id", "item")).distinct()
    found = written(found, "benchmark-candidates")
    pairs = found.join(wanted, "item")
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    share = F.size(F.array_intersect(shingle_set(F.col("text")), F.col("item_set"))) / F.size("item_set")
    return (texts.join(broadcast_small(pairs, found.count()), "id")
            .select(F.col("id").alias(id_column), F.col("item").alias(item_id), share.alias("containment"))
            .where(F.col("containment") >= least_share).groupBy(id_column, item_id)
            .agg(F.max("containment").alias("containment")))
