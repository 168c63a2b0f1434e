"""Counting unigram tokens without building them.

A unigram tokenizer takes the pieces with the largest sum of scores.  An
Aho-Corasick automaton lists all vocabulary pieces in a text, and dynamic
programming carries only the best score and the number of pieces up to each
character.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namewatch.llm.tables import map_batches

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
MAX_CACHED_WORDS = 300_000
MAX_CACHED_LENGTH = 50


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, in id order."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))]


class PieceCounter:
    """Counts the pieces of the best segmentation of a text.

    Ties go to the longer last piece.  A character that no piece covers alone can
    be read as unknown, at the smallest score less a penalty, and counts its
    UTF-8 bytes.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        self.found = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.single = {p for p, _ in pieces if len(p) == 1}
        self.unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN_PENALTY
        # Unless a piece goes on after a word's end, words can be counted one by one.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p, _ in pieces)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$" if apart else "(?s:.+)")
        self.cache: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        n = len(word)
        scores, counts = [0.0] * (n + 1), [0] * (n + 1)
        matches = self.found.iter(word)
        match = next(matches, None)
        for end in range(1, n + 1):
            best, count, first = None, 0, 0
            while match is not None and match[0] == end - 1:
                length, score = match[1]
                start = end - length
                total = scores[start] + score
                if best is None or total > best or total == best and start < first:
                    best, count, first = total, counts[start] + 1, start
                match = next(matches, None)
            letter = word[end - 1]
            if letter not in self.single and (best is None or scores[end - 1] + self.unknown > best):
                best, count = scores[end - 1] + self.unknown, counts[end - 1] + len(letter.encode())
            scores[end], counts[end] = best, count
        return counts[n]

    def __call__(self, text: str) -> int:
        if not text:
            return 0
        if len(self.cache) > MAX_CACHED_WORDS:
            self.cache.clear()
        total = 0
        for word, times in Counter(self.words.findall(SPACE + text.replace(" ", SPACE))).items():
            n = self.cache.get(word)
            if n is None:
                n = self.count_word(word)
                if len(word) <= MAX_CACHED_LENGTH:
                    self.cache[word] = n
            total += n * times
        return total


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The number of unigram tokens of every whole text.

    Returns one row per input row: the id and ``n_tokens``.  A null or empty
    text has none.  Repeated rows count alike; an empty table gives an empty
    result.  Other columns are not returned, so their names cannot clash.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = PieceCounter(shared.value)
        for batch in batches:
            counts = pa.array([count(x.as_py() or "") for x in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], ["id", "n_tokens"])

    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return map_batches(texts, run, f"id {id_type}, n_tokens long").select(F.col("id").alias(id_column), "n_tokens")
