"""Quality rules combined by weak supervision, in DataFrame operations only.

Each rule looks at one measure of a text and approves (1), objects (-1) or
abstains (0).  Nobody says how reliable the rules are: expectation
maximisation estimates, from the votes alone, how often each rule approves or
objects on good and on bad texts.  A text is kept when the probability that it
is good, given all votes, is at least one half.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.storage import settled
from recordflow.llm.text import WORD_PATTERN

WINDOW = 8  # words in a repeated passage


def _follow(hashes: str, step: int) -> Column:
    """Hash of each element with the one ``step`` places later."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(F.col(hashes), i + step)))


def _repeated(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from the hash of the window that starts at each word."""

    def covered(ordered: Column) -> Column:
        twice = F.transform(ordered, lambda w, i: F.when(
            (w["h"] == F.get(ordered, i - 1)["h"]) | (w["h"] == F.get(ordered, i + 1)["h"]), w["at"]))
        return F.sort_array(F.filter(twice, lambda at: at.isNotNull()))

    def words(at: Column) -> Column:
        reach = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda a, b: a + b)

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    # A one-element array names an intermediate result, so that it is computed once per text.
    marked = F.transform(F.array(ordered), covered)
    return F.get(F.transform(marked, words), F.lit(0))


def text_measures(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Counts over each whole text; NULL has no words.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in 8-word passages that occur twice or more),
    and for the rules ``n_distinct``, ``n_capitals`` and ``n_shouts``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\f\r"))) > 0)
    base = docs.select(
        F.col(id_col), F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)).alias("_words"), lines.alias("_lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit(r"[!?]{2,}")).cast("long").alias("n_shouts"))
    counted = base.select(
        id_col, "n_symbols", "n_capitals", "n_shouts", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_h"))
    carried = [c for c in counted.columns if c != "_h"]
    for step in (1, 2, 4):  # hashes of two, four and eight words
        counted = counted.select(*carried, _follow("_h", step).alias("_h"))
    windows = counted.select(*carried, F.slice("_h", F.lit(1), F.greatest(F.size("_h") - (WINDOW - 1), F.lit(0))).alias("_h"))
    repeats = F.when(F.size(F.array_distinct("_h")) < F.size("_h"), _repeated(F.col("_h"))).otherwise(F.lit(0).cast("long"))
    return windows.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", repeats.alias("n_repeat_words"), "n_distinct", "n_capitals", "n_shouts")


def _vote(measure: Column, approve: float, object_to: float) -> Column:
    """Approve up to one bound, object above the other, abstain between them or where the measure is NULL."""
    return F.when(measure <= approve, 1).when(measure > object_to, -1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """Votes over the columns of ``text_measures``."""
    words = F.nullif(F.col("n_words"), F.lit(0))
    return {
        "symbols": _vote(F.col("n_symbols") / words, 0.02, 0.15),
        "repeated_lines": _vote(F.col("n_dup_lines") * 10 / words, 0.02, 0.5),
        "repeated_passages": _vote(F.col("n_repeat_words") / words, 0.05, 0.3),
        "shouting": _vote(F.col("n_shouts") / words, 0.01, 0.1),
        "capitals": _vote(F.col("n_capitals") / F.nullif(F.col("word_chars"), F.lit(0)), 0.1, 0.3),
        "word_length": _vote(F.abs(F.col("word_chars") / words - 6), 3.0, 6.0),
        "variety": F.when(F.col("n_words") >= 50, _vote(1 - F.col("n_distinct") / words, 0.75, 0.9)).otherwise(0),
    }


def fit_votes(votes: DataFrame, rules: list[str], rounds: int = 12, smoothing: float = 0.5) -> tuple[float, dict[str, dict[int, float]]]:
    """Log odds that a text is good before any vote, and what each vote of each rule adds.

    A rule that abstains says nothing either way.  The distinct combinations
    of votes, at most ``3 ** rules`` rows, are counted once; every round is an
    aggregate over that table.  The first round takes a text for good unless a
    rule objects.
    """
    table = settled(votes.groupBy(*rules).agg(F.count(F.lit(1)).alias("n")))
    objections = reduce(lambda a, b: a + b, [(F.col(r) == -1).cast("int") for r in rules])
    good = F.when(objections == 0, 0.95).otherwise(0.1)
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("vote")) for r in rules])).alias("v")
    prior, weight = 0.0, {r: dict.fromkeys((-1, 0, 1), 0.0) for r in rules}
    for _ in range(rounds):
        counts = (
            table.select("n", (F.col("n") * good).alias("good"), each).groupBy("v.rule", "v.vote")
            .agg(F.sum("good").alias("good"), F.sum(F.col("n") - F.col("good")).alias("bad")).collect()
        )
        n_good, n_bad = (sum(c[side] for c in counts) / len(rules) for side in ("good", "bad"))
        last, prior = prior, math.log((n_good + smoothing) / (n_bad + smoothing))
        found = {(c["rule"], c["vote"]): c for c in counts}
        none = {"good": 0.0, "bad": 0.0}
        for r in rules:
            approved, objected = found.get((r, 1), none), found.get((r, -1), none)
            for v, c in ((1, approved), (-1, objected)):
                shares = [(c[side] + smoothing) / (approved[side] + objected[side] + 2 * smoothing) for side in ("good", "bad")]
                weight[r][v] = math.log(shares[0] / shares[1])
        good = posterior(prior, weight)
        if abs(prior - last) < 1e-4:
            break
    return prior, weight


def posterior(prior: float, weight: dict[str, dict[int, float]]) -> Column:
    """Probability that a text is good, given its votes."""
    odds = F.lit(prior)
    for rule, by_vote in weight.items():
        odds = odds + F.when(F.col(rule) == 1, by_vote[1]).when(F.col(rule) == -1, by_vote[-1]).otherwise(by_vote[0])
    return 1 / (1 + F.exp(-odds))


def judge(measures: DataFrame, failed: Column) -> DataFrame:
    """``measures`` with ``base_failed``, each rule's vote, ``p_good`` and ``kept``.

    A text with ``base_failed`` true is never kept and takes no part in the estimates.
    """
    votes = rule_votes()
    voted = settled(measures.withColumn("base_failed", failed).withColumns(votes))
    prior, weight = fit_votes(voted.where("not base_failed"), list(votes))
    return voted.withColumn("p_good", posterior(prior, weight)).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))
