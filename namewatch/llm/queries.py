"""The text operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns one row per document unless it
says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.llm.bpe import encode_texts, read_automaton
from namewatch.llm.conversation_trie import coded_turns, prefix_trie, with_shared_openings
from namewatch.llm.decontaminate import benchmark_leaks
from namewatch.llm.hilbert import hilbert_shards
from namewatch.llm.licenses import license_notices
from namewatch.llm.near_duplicates import near_duplicate_groups
from namewatch.llm.quality_neighbours import score_quality
from namewatch.llm.quality_rules import filter_by_rules
from namewatch.llm.repeated_lines import drop_repeated_lines
from namewatch.llm.source_mix import mix_sources
from namewatch.llm.tables import documents, held_out
from namewatch.llm.token_alignment import TokenizerPair, align_tokens
from namewatch.llm.token_counts import count_tokens, read_pieces
from namewatch.llm.toxicity import score_toxicity


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder is by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, close in source,
    language and length, for training readers that filter on these."""
    shards = hilbert_shards(documents(spark, data_dir), 24, ["source", "lang", "n_chars"])
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve_index")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of each document, whether it fails the basic limits (50
    words, half of them outside repeated windows) and whether it is kept."""
    judged = filter_by_rules(documents(spark, data_dir))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("passes")).alias("kept"), "good_probability")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item: one row per pair."""
    return benchmark_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, by phrase and by notice."""
    return license_notices(documents(spark, data_dir))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 80 percent the
    same; the document with the smallest id of each group is kept."""
    groups = near_duplicate_groups(documents(spark, data_dir), width=4)
    return groups.select("doc_id", "n_shingles", "component_id",
                         (F.col("doc_id") == F.col("component_id")).alias("kept"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's line counts before and after long lines that five or more
    documents share are dropped, and a digest of the text that stays."""
    kept = drop_repeated_lines(documents(spark, data_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The number of unigram tokens of each document."""
    pieces = read_pieces(vocabulary or tokenizer_file("piece_bpe_32k.model"))
    return count_tokens(documents(spark, data_dir), pieces)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    automaton = read_automaton(vocabulary or tokenizer_file("word_bpe_49k.json"))
    encoded = encode_texts(documents(spark, data_dir), automaton)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def _predicted(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance of being labelled good; a fifth of the labels is held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return _predicted(score_quality(documents(spark, data_dir), labels, ~held_out(F.col("doc_id"))), 0.3)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance of being labelled toxic; a fifth of the labels is held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return _predicted(score_toxicity(documents(spark, data_dir), labels, ~held_out(F.col("doc_id"))), 0.5)


def documents_in_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighing 5, 2, 1 and so on, takes of each document."""
    mixed = mix_sources(documents(spark, data_dir), [5, 2, 1])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of the conversations, each rebuilt to open like the first of its twenty: one row per node."""
    turns = coded_turns(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    rebuilt = with_shared_openings(turns, 20, 4)
    return prefix_trie(rebuilt.select("conv_id", F.unhex(F.array_join("codes", "")).alias("path")))


def document_token_alignment(spark: SparkSession, data_dir: str, vocabulary_a: str | None = None,
                             vocabulary_b: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in each document."""
    return align_tokens(documents(spark, data_dir), TokenizerPair(vocabulary_a or tokenizer_file("byte_bpe_50k.json"),
                                                                  vocabulary_b or tokenizer_file("piece_bpe_32k.model")))
