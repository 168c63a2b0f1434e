"""Scoring toxicity by weak supervision.

Many voters look at each document: lists of insults, models of the word
beginnings that labelled toxic documents use more often, and patterns such as
shouting.  A generative model of their votes on all documents estimates how
accurate each voter is and which ones repeat each other, and gives each document
a probable label.  A linear classifier over how often every word beginning
occurs in a document is trained on those.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.llm import words as w
from namewatch.llm.samples import labelled_sample, without_near_copies
from namewatch.llm.tables import map_batches, written

LEXICONS = {
    "insults": "idiot moron imbecile clown loser fool dumb stupid jerk creep coward",
    "contempt": "pathetic worthless disgusting useless repulsive hateful vile",
    "debasement": "scum trash vermin filth garbage parasite maggot",
}
"""Common English words of abuse."""

STEM_LENGTHS = (4, 5, 6)
VOTERS = [*LEXICONS, *[f"stems_of_{n}" for n in STEM_LENGTHS], "shouting", "nothing_found"]
TOXIC, CLEAN = 1, -1

HASH_BITS = 18
N_STEMS = 4 << HASH_BITS
"""Places in a table of stems; the last two bits of a place tell the stem's length."""


def _word_stems(words: str) -> list[int]:
    """The longest stem of each word in a list."""
    return [int(max(((n, w.word_hashes(np.frombuffer(x.encode(), np.uint8), np.array([0]), np.array([n]))[0])
                     for n in STEM_LENGTHS if len(x) >= n))[1]) for x in words.split()]


_LISTED = sorted((stem, i) for i, words in enumerate(LEXICONS.values()) for stem in set(_word_stems(words)))
LISTED_STEMS = np.array([stem for stem, _ in _LISTED], dtype=np.uint64)
LIST_OF_STEM = np.array([i for _, i in _LISTED])


@dataclass
class Stems:
    """The first four, five and six bytes of the words of some texts.

    ``places`` and ``shares`` hold each text's distinct stems and the square
    roots of how often they occur, as a vector of length 1; those of text i start
    at ``firsts[i]``.  ``listed`` tells which of the listed words each text has,
    ``loud`` how many of its words end in two exclamation marks.
    """

    firsts: np.ndarray
    places: np.ndarray
    shares: np.ndarray
    listed: np.ndarray
    loud: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.firsts) - 1, dtype=np.int32), np.diff(self.firsts))


def stems_of(texts: pa.Array) -> Stems:
    data, offsets = w.text_buffers(texts)
    starts, ends, firsts = w.word_spans(data, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    listed = np.zeros((len(texts), len(LISTED_STEMS)), bool)
    keys = []
    for k, length in enumerate(STEM_LENGTHS):
        long = np.flatnonzero(ends - starts >= length)
        hashes = w.word_hashes(data, starts[long], starts[long] + length)
        at = np.minimum(np.searchsorted(LISTED_STEMS, hashes), len(LISTED_STEMS) - 1)
        known = LISTED_STEMS[at] == hashes
        listed[owner[long[known]], at[known]] = True
        keys.append(owner[long] * N_STEMS + (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64) * 4 + k)
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    owners = keys // N_STEMS
    shares = np.sqrt(counts / np.maximum(np.bincount(owners, weights=counts, minlength=len(texts)), 1)[owners])
    loud = ends - starts > 2
    loud[loud] = (data[ends[loud] - 1] == ord("!")) & (data[ends[loud] - 2] == ord("!"))
    return Stems(np.searchsorted(owners, np.arange(len(texts) + 1)), (keys % N_STEMS).astype(np.int32),
                 shares.astype(np.float32), listed, np.bincount(owner[loud], minlength=len(texts)))


def _sums(to: np.ndarray, x: np.ndarray, values: np.ndarray, at: np.ndarray, size: int, block: int = 1 << 19) -> np.ndarray:
    """The sum of ``x * values[at]`` for each place in ``to``, in blocks that need little memory."""
    out = np.zeros(size)
    for a in range(0, len(x), block):
        b = a + block
        out += np.bincount(to[a:b], weights=x[a:b] * values[at[a:b]], minlength=size)
    return out


def fit_linear(owners: np.ndarray, places: np.ndarray, shares: np.ndarray, target: np.ndarray,
               rounds: int = 50) -> tuple[np.ndarray, float]:
    """Logistic regression on how often a document has each stem; soft targets.

    Each stem is first scaled by the logarithm of how much more toxic documents
    use it than others, so that a few examples are enough to tell the stems that matter.
    """
    n, n_toxic = len(target), target.sum()
    if not 0 < n_toxic < n:
        return np.zeros(N_STEMS, np.float32), 4.0 if n and n_toxic else -4.0
    in_toxic = _sums(places, shares, target, owners, N_STEMS)
    in_clean = _sums(places, shares, 1 - target, owners, N_STEMS)
    scale = np.log((in_toxic / n_toxic + 1 / n) / (in_clean / (n - n_toxic) + 1 / n)).astype(np.float32)
    x = shares * scale[places]
    size = np.float32(np.sqrt((x @ x) / n) + 1e-12)
    x /= size
    scale /= size

    # The rarer class counts more, though not as much as the other in all.
    weight = 1 + target * (np.sqrt(max((n - n_toxic) / n_toxic, 1)) - 1)
    ahead = np.random.default_rng(0).random(N_STEMS)
    for _ in range(8):  # the largest curvature, which bounds the step
        ahead /= np.linalg.norm(ahead) + 1e-12
        value = _sums(owners, x, ahead, places, n) * weight
        ahead = _sums(places, x, value, owners, N_STEMS)
    step = 1 / (0.25 * (1.1 * np.linalg.norm(ahead) + weight.sum()) + 0.01)
    weights, bias, ahead, bias_ahead, pace = np.zeros(N_STEMS), -2.0, np.zeros(N_STEMS), -2.0, 1.0
    for _ in range(rounds):
        value = _sums(owners, x, ahead, places, n) + bias_ahead
        error = (1 / (1 + np.exp(-np.clip(value, -30, 30))) - target) * weight
        slope = _sums(places, x, error, owners, N_STEMS) + 0.01 * ahead
        last, last_bias, last_pace = weights, bias, pace
        weights, bias, pace = ahead - step * slope, bias_ahead - step * error.sum(), (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = weights + (last_pace - 1) / pace * (weights - last)
        bias_ahead = bias + (last_pace - 1) / pace * (bias - last_bias)
    return (weights * scale).astype(np.float32), float(bias)


@dataclass
class Voters:
    """The listed words that count, and a linear model for each stem length."""

    trusted: np.ndarray
    weights: np.ndarray | None
    biases: np.ndarray

    def votes(self, stems: Stems) -> np.ndarray:
        """A row per text and a column per voter."""
        n, n_models = len(stems.loud), len(STEM_LENGTHS)
        out = np.zeros((n, len(VOTERS)), np.int8)
        for i in range(len(LEXICONS)):
            out[:, i] = TOXIC * stems.listed[:, self.trusted & (LIST_OF_STEM == i)].any(axis=1)
        if self.weights is not None:
            value = np.bincount(stems.owners.astype(np.int64) * n_models + stems.places % 4, minlength=n * n_models,
                                weights=stems.shares * self.weights[stems.places]).reshape(n, n_models) + self.biases
            out[:, len(LEXICONS): -2] = np.where(value >= 0, TOXIC, CLEAN)
        out[:, -2] = TOXIC * (stems.loud >= 5)
        out[:, -1] = CLEAN * ~(out[:, :-2] == TOXIC).any(axis=1)
        return out


def _fitted(sample: DataFrame, fit: Callable[[Stems, np.ndarray], Any]) -> Any:
    """``fit`` to the stems and labels of a bounded table of ``text`` and ``label``.

    A task does the work, so the texts never reach the driver, only the result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, labels = [stems_of(pa.array([], pa.string()))], [np.zeros(0)]
        for batch in batches:
            for a, b in w.slices(batch.column(0)):
                parts.append(stems_of(batch.column(0).slice(a, b - a)))
                labels.append(batch.column(1).slice(a, b - a).to_numpy())
        firsts = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.firsts) for p in parts]))])
        stems = Stems(firsts, *(np.concatenate([getattr(p, c) for p in parts]) for c in ("places", "shares", "listed", "loud")))
        del parts
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(stems, np.concatenate(labels)))], pa.binary())], ["model"])

    # Sorted, so that the same rows give the same model in whatever order they arrive.
    rows = sample.select("text", "label").repartitionById(1, F.lit(0)).sortWithinPartitions("label", F.xxhash64("text"))
    found = map_batches(rows, run, "model binary").collect()
    return pickle.loads(found[0].model) if found else fit(stems_of(pa.array([], pa.string())), np.zeros(0))


def learned_voters(stems: Stems, labels: np.ndarray) -> Voters:
    """Voters that learn from labelled texts.

    Listed words that at least four clean documents have, and that are not even
    twice as common in toxic ones, do not count.
    """
    toxic, clean = stems.listed[labels == 1], stems.listed[labels == 0]
    lift = toxic.sum(axis=0) / max(len(toxic), 1) / ((clean.sum(axis=0) + 0.1) / max(len(clean), 1))
    trusted = (clean.sum(axis=0) < 4) | (lift >= 2)
    if not len(toxic) or not len(clean):
        return Voters(trusted, None, np.zeros(len(STEM_LENGTHS)))
    weights, biases, owners = np.zeros(N_STEMS, np.float32), [], stems.owners
    for k in range(len(STEM_LENGTHS)):
        own = stems.places % 4 == k
        part, bias = fit_linear(owners[own], stems.places[own], stems.shares[own], labels)
        weights += part
        biases.append(bias)
    return Voters(trusted, weights, np.array(biases))


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The chance of being toxic for each vote pattern.

    ``votes`` has a row per distinct pattern, ``counts`` how many documents
    have it.  Expectation maximisation estimates each voter's accuracy; voters
    whose errors go together share their weight.
    """
    cast = votes != 0
    n_cast = (cast * counts[:, None]).sum(axis=0)
    share, right, alone = 0.1, np.full(votes.shape[1], 0.9), np.ones(votes.shape[1])
    chance = np.full(len(votes), share)
    for _ in range(rounds):
        odds = (votes * np.log(right / (1 - right)) * alone).sum(axis=1) + np.log(share / (1 - share))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        correct = cast * np.where(votes == TOXIC, chance[:, None], 1 - chance[:, None])
        # Prior: as much weight as a tenth of the votes, at an accuracy of 0.9.
        prior = 0.1 * n_cast + 1
        right = np.clip(((correct * counts[:, None]).sum(axis=0) + 0.9 * prior) / (n_cast + prior), 0.01, 0.99)
        share = float(np.clip((chance * counts).sum() / max(counts.sum(), 1), 0.01, 0.5))
        wrong = (cast - correct) * np.sqrt(counts)[:, None]
        wrong = wrong / (np.linalg.norm(wrong, axis=0) + 1e-6)
        together = wrong.T @ wrong
        np.fill_diagonal(together, 0)
        alone = 1 / (1 + 0.5 * together.mean(axis=0))
    return chance


def score_toxicity(docs: DataFrame, labels: DataFrame, learnable: Column, label: str = "toxic",
                   per_class: int = 5_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The chance that each document is toxic.

    Voters learn from at most ``per_class`` documents of each class among the
    labels for which ``learnable`` holds; their accuracies come from the votes on
    all documents.  The classifier learns from at most twice as many documents of
    each probable class.  Returns one row per input row: the id and ``score`` from 0 to 1.

    A null or empty text scores as one whose words say nothing either way.
    Without labels only the general word lists and patterns vote.  Repeated
    rows score alike; an empty table gives an empty result.  Other columns are
    not returned, so their names cannot clash.
    """
    spark = docs.sparkSession
    sample = labelled_sample(docs, labels, label, learnable, per_class, id_column, text_column)
    voters = spark.sparkContext.broadcast(_fitted(written(without_near_copies(sample), "toxic-sample"), learned_voters))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in w.slices(batch.column(1)):
                votes = voters.value.votes(stems_of(batch.column(1).slice(a, b - a)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(
                    [x.tobytes() for x in votes], pa.binary())], ["id", "votes"])

    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    rows = written(map_batches(texts, vote, f"id {id_type}, votes binary"), "toxic-votes")

    # At most 3^voters patterns, however many documents there are.
    patterns = rows.groupBy("votes").count().orderBy("votes").collect()
    votes = np.array([np.frombuffer(p.votes, np.int8) for p in patterns]).reshape(-1, len(VOTERS))
    chance = fit_votes(votes, np.array([p["count"] for p in patterns], float))

    # The label of a training row is the number of its vote pattern.
    numbered = spark.createDataFrame([(bytes(p.votes), i, bool(chance[i] >= 0.5)) for i, p in enumerate(patterns)],
                                     "votes binary, label int, toxic boolean")
    rows = rows.join(F.broadcast(numbered), "votes")
    parts = [rows.where(F.col("toxic") == toxic).orderBy(F.xxhash64("id"), "id").limit(2 * per_class) for toxic in (True, False)]
    chosen = parts[0].union(parts[1]).select("id", "label").dropDuplicates(["id"])
    chosen = without_near_copies(texts.join(F.broadcast(chosen), "id").select("text", "label"))
    model = spark.sparkContext.broadcast(_fitted(chosen, lambda stems, pattern: fit_linear(
        stems.owners, stems.places, stems.shares, chance[pattern.astype(int)])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value
        for batch in batches:
            for a, b in w.slices(batch.column(1)):
                stems = stems_of(batch.column(1).slice(a, b - a))
                value = np.bincount(stems.owners, weights=stems.shares * weights[stems.places], minlength=b - a) + bias
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(
                    1 / (1 + np.exp(-np.clip(value, -30, 30))), pa.float64())], ["id", "score"])

    return map_batches(texts, score, f"id {id_type}, score double").select(F.col("id").alias(id_column), "score")
