"""Quality by pairwise ranking: a Bradley-Terry model over text measures.

A preferred document should beat a rejected one.  The probability of that is
the logistic function of the difference of their scores, and a score is a
weighted sum of measures of the text.  The weights are learned by the logistic
loss on feature differences, over every pair of a preferred and a rejected
document.  That takes time in proportion to the documents, not to the pairs:
documents of nearly equal score lose to the others with the same probability,
so sums over each small range of scores stand for its documents.  The threshold
is the quantile of training scores that leaves the share of rejected documents
below it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.samples import summed
from recordflow.llm.text import blocks, letter_runs, lower_table, span_hashes
from recordflow.session import ship_package

MEASURES = (
    "log words", "letters per word", "capital letters", "digits", "symbols", "bars", "exclamation marks",
    "other punctuation", "line breaks", "repeats of the word before", "repeats within eight words",
    "words in capitals",
)

RANGES = 256  # of scores, in learning the weights
FINE_RANGES = 1 << 16  # of scores, in setting the threshold


def measures(texts) -> np.ndarray:
    """One row of ``MEASURES`` per whole text, each a share or a logarithm; an empty text gets zeros."""
    n = len(texts)
    sums = np.zeros((n, 13))
    for block in blocks(texts):
        raw, low = block.raw, lower_table()[block.raw]
        letter = low != 32
        capital = letter & (low != raw)
        ascii_mark = (raw > 32) & (raw < 127) & ~letter
        digit = (raw >= 48) & (raw <= 57)
        symbol = np.isin(raw, [ord(c) for c in "#*$%&<>@^~"])
        starts, ends = letter_runs(low)
        h = span_hashes(low, starts, ends)
        part = np.searchsorted(block.starts, starts, side="right") - 1
        again = np.zeros(len(h), bool)
        for lag in range(1, 9):
            same = (h[lag:] == h[:-lag]) & (part[lag:] == part[:-lag])
            again[lag:] |= same
            if lag == 1:
                before = np.concatenate((np.zeros(min(1, len(h)), bool), same))
        capitals = np.concatenate(([0], np.cumsum(capital)))
        shouted = (capitals[ends] - capitals[starts] == ends - starts) & (ends - starts > 1)
        per_char = [np.ones(len(raw)), letter, capital, digit, symbol, raw == 124, raw == 33,
                    ascii_mark & ~digit & ~symbol & (raw != 124) & (raw != 33), raw == 10]
        counts = [np.add.reduceat(c, block.starts, dtype=np.float64) for c in per_char]
        size = len(block.starts)
        counts += [np.bincount(part, weights=w, minlength=size) for w in (np.ones(len(h)), before, again, shouted)]
        np.add.at(sums, block.rows, np.stack(counts, axis=1))
    chars, letters, capital, digit, symbol, bar, shout, mark, breaks, words, before, again, shouted = sums.T
    w = np.maximum(words, 1)
    return np.stack([
        np.log1p(words), letters / w / 10, capital / np.maximum(letters, 1), digit / np.maximum(chars, 1), symbol / w, bar / w,
        shout / w, mark / w, breaks / w, before / w, again / w, shouted / w], axis=1)


@dataclass(frozen=True)
class RankModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float
    scale: float

    def rank(self, x: np.ndarray) -> np.ndarray:
        """Score of each row of measures; measures far outside the training range are held at its edge."""
        return self.scaled(x) @ self.weights

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.spread, -8, 8)

    def ranges(self, x: np.ndarray, middle: float, reach: float, n: int) -> np.ndarray:
        """Which of ``n`` equal ranges of scores within ``reach`` of ``middle`` each row falls into; the outer ones take all beyond."""
        return np.clip(((self.rank(x) - middle) / reach + 1) / 2 * n, 0, n - 1).astype(np.int64)


# Adds up, over all labelled documents, the matrix that a function gives for some of their measures and labels.
Total = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray], tuple[int, int]], np.ndarray]


def _moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Per label: the number of rows, and the sums of measures and of their squares."""
    rows = np.column_stack((np.ones(len(x)), x, x * x))
    return np.stack([rows[y == label].sum(axis=0) for label in (0, 1)])


def _learn(total: Total, k: int, ridge: float = 1e-3) -> RankModel:
    """Fit by Newton steps on the logistic loss, which is convex; each reads the ``k`` measures of all documents once.

    With one class only there is no pair: all weights are zero, and every text gets the same verdict.
    """
    sums = total(_moments, (2, 2 * k + 1))
    (bad, good), n = sums[:, 0], max(sums[:, 0].sum(), 1)
    mean = sums[:, 1:k + 1].sum(axis=0) / n
    spread = np.sqrt(np.maximum(sums[:, k + 1:].sum(axis=0) / n - mean ** 2, 0)) + 1e-3
    model = RankModel(mean, spread, np.zeros(k), 0.0 if good or not bad else 1.0, 1.0)
    if not good or not bad:
        return model
    one, other = np.triu_indices(k + 1)
    middle, deviation = 0.0, 1.0
    for _ in range(25):
        def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            """Per label and range of scores, the sum of every product of two measures; the first measure is 1."""
            z = np.column_stack((np.ones(len(x)), model.scaled(x)))
            out = np.zeros((2 * RANGES, len(one)))
            np.add.at(out, y * RANGES + model.ranges(x, middle, 4 * deviation, RANGES), z[:, one] * z[:, other])
            return out

        full = np.zeros((2 * RANGES, k + 1, k + 1))
        full[:, one, other] = full[:, other, one] = total(products, (2 * RANGES, len(one)))
        (n_bad, x_bad, xx_bad), (n_good, x_good, xx_good) = (
            (m[:, 0, 0], m[:, 0, 1:], m[:, 1:, 1:]) for m in (part[part[:, 0, 0] > 0] for part in (full[:RANGES], full[RANGES:])))
        ahead = (x_good @ model.weights / n_good)[:, None] - x_bad @ model.weights / n_bad
        p = 1 / (1 + np.exp(np.clip(ahead, -30, 30)))  # probability that the rejected document wins
        q = p * (1 - p)
        slope = (p @ n_bad) @ x_good - (n_good @ p) @ x_bad
        mixed = x_good.T @ q @ x_bad
        curve = np.tensordot(q @ n_bad, xx_good, 1) + np.tensordot(n_good @ q, xx_bad, 1) - mixed - mixed.T
        step = np.linalg.solve(curve / (good * bad) + ridge * np.eye(k), slope / (good * bad) - ridge * model.weights)
        model = replace(model, weights=model.weights + step)
        whole = full.sum(axis=0) / n
        middle = float(whole[0, 1:] @ model.weights)
        deviation = float(np.sqrt(max(model.weights @ whole[1:, 1:] @ model.weights - middle ** 2, 1e-12)))
        if np.abs(step).max() < 1e-3:
            break
    reach = 8 * np.abs(model.weights).sum() + 1e-9
    counts = total(lambda x, y: np.bincount(model.ranges(x, 0.0, reach, FINE_RANGES), minlength=FINE_RANGES)[:, None], (FINE_RANGES, 1))
    below = np.searchsorted(np.cumsum(counts), [bad, bad + 1])  # the ranges of the last score below the threshold and the next
    return replace(model, threshold=float(((below.mean() + 0.5) / FINE_RANGES * 2 - 1) * reach), scale=max(deviation / 4, 1e-6))


def fit_pairs(x: np.ndarray, y: np.ndarray) -> RankModel:
    """Learn from all pairs of a preferred (``y`` = 1) and a rejected (0) row of ``x``."""
    return _learn(lambda measure, shape: measure(x, y), x.shape[1])


def measures_of(docs: DataFrame, text: Column) -> Column:
    """The ``MEASURES`` of each whole text, as an array."""
    ship_package(docs.sparkSession)

    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series(list(measures(texts)))

    measured.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(measured, "array<double>")(text)


def fit_quality(labelled: DataFrame) -> RankModel:
    """Fit on the ``text`` and ``label`` of all rows."""
    return fit_measured(labelled.select(measures_of(labelled, F.col("text")).alias("x"), "label"))


def fit_measured(labelled: DataFrame) -> RankModel:
    """Fit on all rows of measures ``x`` and ``label``; only sums over them reach the driver."""
    ship_package(labelled.sparkSession)
    rows = labelled.select("x", "label").persist()

    def total(measure: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
        def part(batches: Iterator[pd.DataFrame]) -> np.ndarray:
            return sum((measure(np.stack(b["x"].to_list()), b["label"].to_numpy()) for b in batches if len(b)), np.zeros(shape))

        return summed(rows, part, shape)

    try:
        return _learn(total, len(MEASURES))
    finally:
        rows.unpersist()


def quality_of(docs: DataFrame, text: Column, model: RankModel, cut: float) -> Column:
    """Score from 0 to 1 for each whole text, with the threshold at ``cut``; NULL counts as empty."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    offset = float(np.log(cut / (1 - cut)))

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value
        for texts in batches:
            margin = (m.rank(measures(texts)) - m.threshold) / m.scale
            yield pd.Series(1 / (1 + np.exp(-np.clip(margin + offset, -30, 30))))

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(predict, "double")(text)
