"""Filtering documents by weak supervision over simple text rules.

Each rule votes good or bad on a document, or abstains.  Expectation
maximisation over the votes of all documents estimates how often each rule
votes which way on good and on bad documents, without any labels; the
posterior probability of being good then decides, so one odd rule does not
remove a document that all others find good.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.llm.tables import written

SYMBOLS = "#*$%&|<>"
MARK_RUNS = ["!!", "##", "**", "$$", "%%", "&&"]

RULES = {
    "few_symbols": ("n_symbols / word_chars", 0.005, 0.04),
    "few_mark_runs": ("n_mark_runs / n_words", 0.02, 0.15),
    "few_lone_characters": ("n_one_char_words / n_words", 0.2, 0.3),
    "few_repeats": ("n_repeat_words / n_words", 0.15, 0.35),
    "few_equal_lines": ("n_dup_lines / n_lines", 0.05, 0.25),
    "many_words": ("1 - n_distinct_words / n_words", 0.7, 0.85),
}
"""For each rule a share of the text, the most at which it votes good, and the
least at which it votes bad; in between it abstains."""


def _let(value: str, name: str, then: str) -> str:
    """SQL that computes a value once and names it within another expression."""
    return f"transform(array({value}), {name} -> {then})[0]"


_REPEATED_WORDS = _let(
    # Hashes of all windows of three words.
    "slice(transform(hashes, (h, i) -> xxhash64(h, get(hashes, i + 1), get(hashes, i + 2))), 1, size(hashes) - 2)",
    "grams", _let(
        "int(ceil(log2(size(grams) + 1)))", "bits", _let(
            # Sort by hash, with the window's place in the low bits; equal windows become neighbours.
            "sort_array(transform(grams, (g, i) -> shiftleft(shiftright(g, bits), bits) | i))", "keys", _let(
                "transform(filter(keys, (k, i) -> shiftright(k ^ get(keys, i + 1), bits) = 0"
                " or shiftright(k ^ get(keys, i - 1), bits) = 0), k -> int(k & (shiftleft(1L, bits) - 1)))",
                "alike", _let(
                    # The sort compares shortened hashes; settle by the whole ones.
                    "sort_array(filter(alike, (p, i) -> grams[p] = grams[get(alike, i + 1)]"
                    " or grams[p] = grams[get(alike, i - 1)]))", "found",
                    # Each window adds three words, less those that the next one covers.
                    "aggregate(transform(found, (p, i) -> least(3, coalesce(get(found, i + 1) - p, 3))),"
                    " 0L, (n, k) -> n + k)")))))


def _occurrences(text: Column, marks: list[str]) -> Column:
    """How many characters of a text belong to the given strings."""
    rest = reduce(lambda t, m: F.replace(t, F.lit(m), F.lit("")), marks, text)
    return (F.char_length(text) - F.char_length(rest)).cast("long")


def text_profile(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row of counts per document, over its whole text; no shuffle.

    Words are runs of anything but ASCII white space.  ``n_repeat_words``
    counts the words inside three-word windows that occur at least twice in
    the text, ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\x0b\f\r", text)
    rows = docs.select(
        docs[id_column].alias("id"), F.char_length(text).alias("n_chars"), F.split(spaced, " ").alias("parts"),
        F.split(text, "\n").alias("lines"), _occurrences(text, list(SYMBOLS)).alias("n_symbols"),
        (_occurrences(text, MARK_RUNS) / 2).cast("long").alias("n_mark_runs"))
    rows = rows.select("*", F.array_remove("parts", "").alias("words"))
    rows = rows.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    repeated_lines = F.expr("size(filter(lines, x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]'))"
                            " - size(array_distinct(filter(lines, x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]')))")
    return rows.select(
        "id", F.size("words").cast("long").alias("n_words"),
        (F.col("n_chars") - F.size("parts") + 1).cast("long").alias("word_chars"), "n_symbols", "n_mark_runs",
        F.size(F.filter("words", lambda w: F.char_length(w) == 1)).cast("long").alias("n_one_char_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.size("lines") > F.size(F.array_distinct("lines")), repeated_lines).otherwise(0).cast("long")
        .alias("n_dup_lines"),
        F.size(F.array_distinct("hashes")).cast("long").alias("n_distinct_words"),
        F.when(F.size("words") > 3, F.expr(_REPEATED_WORDS)).otherwise(0).cast("long").alias("n_repeat_words"))


def rule_votes() -> list[Column]:
    """1 for good, 0 for bad, null for an abstention; no words, no votes."""
    return [F.expr(f"CASE WHEN n_words = 0 THEN NULL WHEN {share} <= {good} THEN 1 WHEN {share} >= {bad} THEN 0 END")
            .cast("int").alias(name) for name, (share, good, bad) in RULES.items()]


def good_probability(model: Column, votes: list[Column]) -> Column:
    """Probability that a document with these votes is good.

    ``model`` holds the ``share`` of good documents and, per rule, the chance of
    a good vote, among votes cast, on good (``if_good``) and on bad documents
    (``if_bad``).
    """
    odds = F.ln(model["share"] / (1 - model["share"]))
    for i, vote in enumerate(votes):
        good, bad = model["if_good"][i], model["if_bad"][i]
        odds += F.when(vote == 1, F.ln(good / bad)).when(vote == 0, F.ln((1 - good) / (1 - bad))).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def _model(share: Column, if_good: list[Column], if_bad: list[Column]) -> Column:
    return F.struct(share.alias("share"), F.array(*if_good).alias("if_good"), F.array(*if_bad).alias("if_bad"))


def _next_model(patterns: Column, model: Column, n_rules: int) -> Column:
    """One round of expectation maximisation over counted vote patterns."""
    judged = F.transform(patterns, lambda p: F.struct(
        p["votes"].alias("votes"), p["n"].alias("all"),
        (p["n"] * good_probability(model, [p["votes"][i] for i in range(n_rules)])).alias("good")))

    def estimates(rows: Column) -> Column:
        total = lambda value: F.aggregate(rows, F.lit(0.0), lambda s, p: s + value(p))
        within = lambda x: F.greatest(F.lit(0.001), F.least(F.lit(0.999), x))
        bad = lambda p: p["all"] - p["good"]
        good = lambda p: p["good"]

        def rate(i: int, part: Callable[[Column], Column]) -> Column:
            up = total(lambda p: F.when(p["votes"][i] == 1, part(p)).otherwise(0.0))
            cast = total(lambda p: F.when(p["votes"][i].isNotNull(), part(p)).otherwise(0.0))
            return within((up + 0.5) / (cast + 1))

        return _model(within(total(good) / total(lambda p: p["all"])),
                      [rate(i, good) for i in range(n_rules)], [rate(i, bad) for i in range(n_rules)])

    return F.transform(F.array(judged), estimates)[0]


def fit_label_model(votes: DataFrame, names: list[str], rounds: int = 20) -> Column:
    """Expectation maximisation over the votes of all rows, as a constant for
    :func:`good_probability`.

    Rows are first counted by vote pattern, of which there are at most
    3^rules however many rows there are; all rounds then run over those counts
    within one expression.  Estimates are kept within 0.001 to 0.999 by one
    pseudo-count, and an empty table leaves the starting values.
    """
    start = _model(F.lit(0.85), [F.lit(0.97)] * len(names), [F.lit(0.4)] * len(names))
    pattern = F.struct(F.array(*names).alias("votes"), F.col("count").cast("double").alias("n"))
    patterns = votes.groupBy(*names).count().agg(F.sort_array(F.collect_list(pattern)).alias("patterns"))
    turns = F.when(F.size("patterns") > 0, F.sequence(F.lit(1), F.lit(rounds))).otherwise(F.array().cast("array<int>"))
    fitted = patterns.select(F.aggregate(
        turns, start, lambda model, _: _next_model(F.col("patterns"), model, len(names))).alias("model")).first()["model"]
    return _model(F.lit(fitted["share"]), [F.lit(x) for x in fitted["if_good"]], [F.lit(x) for x in fitted["if_bad"]])


def filter_by_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    least_good: float = 0.5) -> DataFrame:
    """Judge every document by the rules' posterior probability.

    Returns one row per input row: the id, the counts of
    :func:`text_profile`, each rule's vote, ``good_probability`` and
    ``passes`` (probability of at least ``least_good``).

    A null or empty text has no words; all rules abstain on it, so it gets the
    overall share of good documents.  Repeated rows are judged alike, and an
    empty table gives an empty result.  Other columns are not returned, so
    their names cannot clash.
    """
    profile = written(text_profile(docs, id_column, text_column).select("*", *rule_votes()), "text-profile")
    model = fit_label_model(profile, list(RULES))
    probability = good_probability(model, [F.col(rule) for rule in RULES])
    return (profile.withColumn("good_probability", probability)
            .withColumn("passes", F.col("good_probability") >= least_good).withColumnRenamed("id", id_column))
