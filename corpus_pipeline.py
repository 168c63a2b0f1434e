"""Preparing a document table for training, from raw texts to token ids.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
one before it kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.llm.bpe import encode_texts, read_automaton
from namewatch.llm.decontaminate import benchmark_leaks
from namewatch.llm.near_duplicates import near_duplicate_groups
from namewatch.llm.quality_neighbours import score_quality
from namewatch.llm.queries import tokenizer_file
from namewatch.llm.repeated_lines import drop_repeated_lines
from namewatch.llm.tables import broadcast_small, documents, held_out, written

LEAST_QUALITY = 0.3


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in a table of rejected ones."""
    rejected = written(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(broadcast_small(rejected, rejected.count()), "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents whose labelled neighbours are of low quality."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = score_quality(docs, labels, ~held_out(F.col("doc_id")))
    return _without(docs, scores.where(F.col("score") < LEAST_QUALITY))


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop long lines that five or more documents share, but for one place."""
    rows = drop_repeated_lines(docs)
    return rows.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicate_groups(docs)
    return _without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return _without(docs, benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, as little-endian unsigned 32-bit integers."""
    automaton = read_automaton(tokenizer_file("word_bpe_49k.json"))
    return encode_texts(docs, automaton).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality", drop_low_quality),
    ("lines", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each result before the next."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
