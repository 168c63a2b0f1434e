"""Byte-pair encoding with an automaton that reads only correct token sequences.

A token sequence is the encoding of some word exactly if the automaton built from
the merge list accepts it.  It starts as one state that reads every single
character.  Each merge (a, b) -> c, in order, changes it: b can no longer follow
a, and wherever a could be read c can, leading to where b led.  A word has one
accepted path, which is found from left to right.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namewatch.llm.tables import map_batches

WORD_END = "</w>"
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACES}\p{{L}}\p{{N}}]+")
END = "\0"
"""Stands for the word end in a word's letters, none of which is this character."""

MAX_CACHED_WORDS = 500_000
MAX_CACHED_LENGTH = 50
"""Longer runs of text are rare and are encoded anew, so the cache has a bounded size."""

MAX_TRANSITIONS = 1_000_000
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class MergeAutomaton:
    """The automaton, kept as what each merge changed.

    The state after a token t is that of t's right part when t was made, less
    what later merges forbade after t.  So whether u can follow t is found by
    looking up the merges of t, its right part, that one's right part and so on
    with u, its left part and so on.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        self.ids, self.special = vocab, special
        self.labels = {i: t for t, i in [*vocab.items(), *special.items()]}
        self.forbidden: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for time, (a, b) in enumerate(merges):
            self._merge(time, vocab[a], vocab[b], vocab[a + b])
        self.forget()

    def forget(self) -> None:
        """Start with empty tables of transitions and of encoded words."""
        self.transitions: dict[tuple[int, int], bool] = {}
        self.encoded: dict[str, bytes] = {}

    def _merge(self, time: int, a: int, b: int, c: int) -> None:
        if self.follows(a, b):
            self.forbidden[a, b] = time
            self.parts.setdefault(c, (a, b, time))

    def follows(self, t: int, u: int) -> bool:
        """Whether the automaton can read u after t."""
        state_time = len(self.ids)
        while True:
            part, made = u, len(self.ids)
            while True:
                time = self.forbidden.get((t, part))
                if time is not None and time < state_time and time <= made:
                    return False
                if part not in self.parts:
                    break
                part, _, made = self.parts[part]
            if t not in self.parts:
                return True
            _, t, state_time = self.parts[t]

    @cached_property
    def arcs(self) -> ahocorasick.Automaton:
        """Finds all tokens in a word that some word's encoding holds, by length and id."""
        found = ahocorasick.Automaton()
        for label, token in self.ids.items():
            letters = label.removesuffix(WORD_END) + END if label.endswith(WORD_END) else label
            if token in self.parts or len(letters.removesuffix(END)) == 1:
                found.add_word(letters, (len(letters), token))
        found.make_automaton()
        return found

    def encode_word(self, letters: str) -> list[int]:
        """Token ids of a word given in byte letters."""
        n = len(letters) + 1
        tokens, starts, transitions, done = [-1] * (n + 1), [0] * (n + 1), self.transitions, -1
        for last, (length, token) in self.arcs.iter(letters + END):
            # Only one token can end the accepted path to a place.
            if last == done:
                continue
            start = last + 1 - length
            if start:
                step = tokens[start], token
                open_step = transitions.get(step)
                if open_step is None:
                    open_step = transitions[step] = self.follows(*step)
                if not open_step:
                    continue
            tokens[last + 1], starts[last + 1], done = token, start, last
        out, end = [], n
        while end:
            out.append(tokens[end])
            end = starts[end]
        return out[::-1]

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the tokens, parted by spaces."""
        return " ".join(map(self.labels.__getitem__, ids.tolist()))


def read_automaton(path: str) -> MergeAutomaton:
    """Compile the automaton of a ``tokenizers`` JSON file whose words end in ``</w>``."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
    return MergeAutomaton(spec["model"]["vocab"], merges, {t["content"]: t["id"] for t in spec["added_tokens"]})


class _Encoder:
    """Splits texts into words and keeps the encodings of words seen lately."""

    def __init__(self, automaton: MergeAutomaton):
        self.automaton = automaton
        self.letters = str.maketrans({chr(b): c for b, c in enumerate(byte_letters())})
        self.special = re.compile("(" + "|".join(map(re.escape, automaton.special)) + ")") if automaton.special else None
        # Kept with the automaton, which a worker process reuses for its next tasks.
        self.cache = automaton.encoded

    def __call__(self, text: str) -> bytes:
        parts = self.special.split(text) if self.special else [text]
        return b"".join(np.uint32(self.automaton.special[x]).tobytes() if i % 2 else self._plain(x)
                        for i, x in enumerate(parts))

    def _plain(self, text: str) -> bytes:
        # Letter by letter: a capital sigma becomes the same letter everywhere.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if len(self.cache) > MAX_CACHED_WORDS or len(self.automaton.transitions) > MAX_TRANSITIONS:
            self.automaton.forget()
            self.cache = self.automaton.encoded
        # No word holds white space.  Four control characters part strings in Python but are no white space here.
        runs = [text] if SEPARATORS.search(text) else text.split()
        return b"".join([self.cache.get(run) or self._run(run) for run in runs])

    def _run(self, run: str) -> bytes:
        """Encode the words of a run without white space, and keep the result."""
        words = WORDS.findall(run)
        if words == [run]:
            letters = run.encode().decode("latin-1").translate(self.letters)
            tokens = self.automaton.encode_word(letters)
            ids = struct.pack(f"<{len(tokens)}I", *tokens)
        else:
            ids = b"".join([self.cache.get(word) or self._run(word) for word in words])
        if len(run) <= MAX_CACHED_LENGTH:
            self.cache[run] = ids
        return ids


def encode_texts(docs: DataFrame, automaton: MergeAutomaton, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per input row: the id, ``n_tokens``, ``ids`` (the token ids
    as little-endian unsigned 32-bit integers in one byte string) and
    ``decoded``.  Texts are split into words after Unicode composition and
    lower-casing; white space is dropped; the names of special tokens in a text
    become those tokens.

    A null or empty text has no tokens.  Repeated rows are encoded alike; an
    empty table gives an empty result.  Other columns are not returned, so
    their names cannot clash.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _Encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [encode(x.as_py() or "") for x in part.column(1)]
                decoded = [encode.automaton.decode(np.frombuffer(x, dtype="<u4")) for x in ids]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                    pa.array(decoded, pa.string())], ["id", "n_tokens", "ids", "decoded"])

    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return (map_batches(texts, run, f"id {id_type}, n_tokens long, ids binary, decoded string")
            .select(F.col("id").alias(id_column), "n_tokens", "ids", "decoded"))
