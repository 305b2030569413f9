"""Toxicity: a small convolutional text classifier with thresholds per language.

Every word is the sum of hashed embeddings: one for the word and one for each
of its first few letters, so that inflected forms share a part.  Filters one,
two and three words wide slide over the text, the largest response of each
filter is kept, and a logistic layer turns these into a probability.
Training reads every labelled text, whole: in each round all tasks train on
their own texts from the same start, and what they changed is averaged.  The
language that sets the threshold is predicted from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from recordflow.llm.language import UNKNOWN, LanguageModel, classify
from recordflow.llm.samples import moved_to_cut, summed, unpacked
from recordflow.llm.text import blocks, letter_runs, lower_table, mix, span_hashes
from recordflow.session import ship_package

BITS = 17
WIDTHS = (1, 2, 3)
FILTERS = 6
DIM = 8
PREFIXES = (3, 5, 7)

ROUNDS = 6  # times that training reads every text
TASK_TEXTS = 4096  # texts that one task trains on, about
LEARN_SHARE = 0.75  # of the labelled texts; the others set the thresholds
STEPS, MOST_ODDS = 32, 30  # thresholds are multiples of 1/32 in log odds, from -30 to 30
BINS = 2 * STEPS * MOST_ODDS


def word_units(texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: the row of each part, where its words begin, and the buckets of each word and its prefixes.

    Every part ends in one empty word (bucket 0), so every text has at least
    one position.  Letters above U+1FFFF count as spaces.
    """
    for block in blocks(texts):
        chars = lower_table()[block.raw]
        starts, ends = letter_runs(chars)
        units = np.stack(
            [mix(span_hashes(chars, starts, ends), BITS)]
            + [mix(span_hashes(chars, starts, np.minimum(ends, starts + n)) * np.uint64(2 * n + 1), BITS) for n in PREFIXES],
            axis=1,
        )
        first = np.searchsorted(starts, block.starts)
        n = len(block.starts)
        places = np.append(first[1:], len(starts))
        padded = np.insert(units, places, 0, axis=0)
        yield block.rows, first + np.arange(n), padded


@dataclass
class ToxicityModel:
    embedding: np.ndarray  # buckets by DIM; row 0 and buckets rarely seen in training are zero
    filters: list[np.ndarray]  # per width: width by DIM by FILTERS
    bias: np.ndarray
    weights: np.ndarray
    intercept: float
    languages: LanguageModel | None = None
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5


def _product(x: np.ndarray, f: np.ndarray) -> np.ndarray:
    """``x @ f``, added up in the same order for every row, however many rows there are."""
    columns = np.ascontiguousarray(x.T)  # long rows are several times faster to add than short ones
    out = columns[0] * f[0][:, None]
    for d in range(1, len(f)):
        out += columns[d] * f[d][:, None]
    return out.T


def _responses(model: ToxicityModel, units: np.ndarray, starts: np.ndarray, product=_product) -> list[np.ndarray]:
    """Response of every filter at every word, per width.  Past the last word of its text a filter sees empty words."""
    x = model.embedding[units[:, 0]]
    for part in units.T[1:]:
        x += model.embedding[part]
    ends = np.append(starts[1:], len(units))
    last = np.repeat(ends - 1, ends - starts)  # the empty word that closes each text
    ahead = [x] + [x[np.minimum(np.arange(len(units)) + j, last)] for j in range(1, max(WIDTHS))]
    out = []
    for width, f in zip(WIDTHS, model.filters):
        z = product(x, f[0])
        for j in range(1, width):
            z += product(ahead[j], f[j])
        out.append(z)
    return out


def probabilities(texts, model: ToxicityModel) -> np.ndarray:
    """Uncalibrated probability for each text; parts of a long text share their largest responses."""
    pooled = np.full((len(texts), len(WIDTHS) * FILTERS), -np.inf, np.float32)
    for rows, starts, units in word_units(texts):
        best = np.concatenate([np.maximum.reduceat(z, starts, axis=0) for z in _responses(model, units, starts)], axis=1)
        np.maximum.at(pooled, rows, best)
    hidden = np.maximum(pooled + model.bias, 0)
    return 1 / (1 + np.exp(-np.clip((hidden * model.weights).sum(axis=1) + model.intercept, -30, 30)))


def _text_counts(texts, y) -> np.ndarray:
    """For each bucket, how many texts of either label hold it.  Every text holds bucket 0."""
    y, seen = np.asarray(y), np.zeros((1 << BITS, 2))
    last, held = -1, np.zeros(0, np.int64)
    for rows, starts, units in word_units(texts):
        for row, part in zip(rows, np.split(units, starts[1:])):
            found = np.unique(part)
            if row == last:  # a further part of a long text
                found = np.setdiff1d(found, held, assume_unique=True)
                held = np.concatenate((held, found))
            else:
                last, held = row, found
            seen[found, y[row]] += 1
    return seen


def _start(seen: np.ndarray, min_docs: int, rng) -> tuple[ToxicityModel, np.ndarray]:
    """Initial model and the buckets it may learn.

    The first embedding coordinate starts at the smoothed log odds of seeing
    the bucket in a positive document, a warm start that shortens training.
    """
    known = seen.sum(axis=1) >= min_docs
    known[0] = False
    rate = (seen + 0.5) / (seen[0] + 1)
    embedding = rng.normal(0, 0.05, (1 << BITS, DIM))
    embedding[:, 0] = np.clip(np.log(rate[:, 1] / rate[:, 0]), -2, 4) / 4
    embedding[~known] = 0
    filters = [rng.normal(0, 0.2, (w, DIM, FILTERS)) for w in WIDTHS]
    for f in filters:
        f[:, 0, 0] = 1.0 / len(f)
    return ToxicityModel(
        embedding.astype(np.float32), [f.astype(np.float32) for f in filters],
        np.zeros(len(WIDTHS) * FILTERS, np.float32), np.full(len(WIDTHS) * FILTERS, 0.3, np.float32), -2.0), known


def _peaks(texts, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Largest response of each filter in each whole text, and the buckets of the words that gave it."""
    best = np.full((len(texts), len(WIDTHS), FILTERS), -np.inf, np.float32)
    words = np.zeros((*best.shape, max(WIDTHS), 1 + len(PREFIXES)), np.int64)
    for rows, starts, units in word_units(texts):
        responses = _responses(model, units, starts, np.matmul)
        for row, start, end in zip(rows, starts, np.append(starts[1:], len(units))):
            for k, z in enumerate(responses):
                at = start + z[start:end].argmax(axis=0)
                top = z[at, np.arange(FILTERS)]
                new = top > best[row, k]
                best[row, k, new] = top[new]
                words[row, k, new] = units[np.minimum(at[new, None] + np.arange(max(WIDTHS)), end - 1)]
    return best.reshape(len(texts), -1), words


class Trainer:
    """Fits a model by Adam on the log loss; only the winning position of each filter passes a gradient back."""

    def __init__(self, model: ToxicityModel, known: np.ndarray, rate: float = 0.01):
        self.known, self.rate, self.steps = known, rate, 0
        self.params = [p.copy() for p in (model.embedding, *model.filters, model.bias, model.weights)]
        self.params.append(np.array([model.intercept], np.float32))
        self.first = [np.zeros_like(p) for p in self.params]
        self.second = [np.zeros_like(p) for p in self.params]

    @property
    def model(self) -> ToxicityModel:
        embedding, *filters, bias, weights, intercept = self.params
        return ToxicityModel(embedding, filters, bias, weights, float(intercept[0]))

    def read(self, texts: list[str], y: np.ndarray, rng, batch: int = 64) -> None:
        """Take one step for each ``batch`` of texts, in random order; without texts, none."""
        for at in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch)):
            if len(at):
                self._step([texts[i] for i in at], y[at])

    def _step(self, texts: list[str], y: np.ndarray) -> None:
        model = self.model
        best, words = _peaks(texts, model)
        pooled = best + model.bias
        hidden = np.maximum(pooled, 0)
        p = 1 / (1 + np.exp(-np.clip(hidden @ model.weights + model.intercept, -30, 30)))
        err = ((p - y) / len(y)).astype(np.float32)
        back = err[:, None] * model.weights * (pooled > 0)
        touched: list[np.ndarray] = []
        slopes: list[np.ndarray] = []
        grads = [np.zeros_like(f) for f in model.filters]
        for k, width in enumerate(WIDTHS):
            g = back[:, k * FILTERS:(k + 1) * FILTERS]
            for j in range(width):
                units = words[:, k, :, j]
                grads[k][j] = np.einsum("df,dfe->ef", g, model.embedding[units].sum(axis=2))
                slope = g[:, :, None] * model.filters[k][j].T[None]
                for u in range(units.shape[2]):
                    touched.append(units[:, :, u].ravel())
                    slopes.append(slope.reshape(-1, DIM))
        rows, inverse = np.unique(np.concatenate(touched), return_inverse=True)
        dense = np.zeros((len(rows), DIM), np.float32)
        np.add.at(dense, inverse, np.concatenate(slopes))
        dense[~self.known[rows]] = 0
        self.steps += 1
        size = self.rate / (1 - 0.9 ** min(self.steps, 1000)) * np.sqrt(1 - 0.999 ** self.steps)
        for i, g in enumerate([dense, *grads, back.sum(axis=0), hidden.T @ err, err.sum(keepdims=True)]):
            at = rows if i == 0 else slice(None)
            self.first[i][at] = 0.9 * self.first[i][at] + 0.1 * g
            self.second[i][at] = 0.999 * self.second[i][at] + 0.001 * g * g
            self.params[i][at] -= size * self.first[i][at] / (np.sqrt(self.second[i][at]) + 1e-8)


def train(texts: list[str], y: np.ndarray, epochs: int = ROUNDS, min_docs: int = 8, seed: int = 7) -> ToxicityModel:
    """Fit on texts at hand."""
    rng = np.random.default_rng(seed)
    trainer = Trainer(*_start(_text_counts(texts, y), min_docs, rng))
    for _ in range(epochs):
        trainer.read(texts, y, rng)
    return trainer.model


def _table(params: list[np.ndarray]) -> np.ndarray:
    """All parameters in rows of DIM, the last one filled up with zeros."""
    flat = np.concatenate([p.ravel() for p in params]).astype(np.float64)
    return np.pad(flat, (0, -len(flat) % DIM)).reshape(-1, DIM)


def train_on_all(rows: DataFrame, min_docs: int = 8, seed: int = 7) -> ToxicityModel:
    """Fit on the ``text`` and ``label`` of all ``rows``, which are read once a round.

    Each task of a round trains on its partition from the same start.  A
    parameter then moves by the mean change of the tasks that changed it, so
    a word that few tasks have seen is learned as fast as a common one.
    """
    seen = summed(rows, lambda batches: sum((_text_counts(b["text"], b["label"]) for b in batches), np.zeros((1 << BITS, 2))), (1 << BITS, 2))
    model, known = _start(seen, min_docs, np.random.default_rng(seed))
    for turn in range(ROUNDS):
        shared = rows.sparkSession.sparkContext.broadcast((model, known))

        def changes(batches: Iterator[pd.DataFrame]) -> np.ndarray:
            trainer, rng = Trainer(*shared.value), np.random.default_rng(seed + turn)
            before = _table(trainer.params)
            for b in batches:
                trainer.read(b["text"].tolist(), b["label"].to_numpy(), rng)
            moved = _table(trainer.params) - before
            return np.column_stack((moved, moved.any(axis=1)))

        trainer = Trainer(model, known)
        table = _table(trainer.params)
        total = summed(rows, changes, (len(table), DIM + 1))
        flat = (table + total[:, :DIM] / np.maximum(total[:, DIM:], 1)).ravel()
        for p in trainer.params:
            p[...] = flat[:p.size].reshape(p.shape)
            flat = flat[p.size:]
        model = trainer.model
        shared.unpersist()
    return model


def best_threshold(counts: np.ndarray) -> float:
    """The cut with the largest F1, midway between the two filled bins it separates.

    ``counts`` has the texts of either label in each of the ``BINS`` of log odds.
    """
    filled = np.flatnonzero(counts.any(axis=1))[::-1]
    hit = np.cumsum(counts[filled, 1])
    k = int((2 * hit / (np.cumsum(counts[filled].sum(axis=1)) + hit[-1])).argmax())
    edges = 1 / (1 + np.exp(MOST_ODDS - np.arange(BINS + 1) / STEPS))
    return float((edges[filled[k]] + (edges[filled[k + 1] + 1] if k + 1 < len(filled) else 0.0)) / 2)


def fit_toxicity(labelled: DataFrame, languages: LanguageModel, min_positive: int = 20) -> ToxicityModel:
    """Train on three quarters of ``labelled`` and calibrate one threshold per language on the rest.

    ``labelled`` comes from ``samples.labelled_texts``; every row of it is used.
    A language with fewer than ``min_positive`` toxic rows to calibrate on uses the
    threshold of all languages together.  With one class only, every text gets
    that class's rate as its probability.
    """
    ship_package(labelled.sparkSession)
    learn = F.col("_u") < LEARN_SHARE
    sizes = {(r["learn"], r["label"]): r["count"] for r in labelled.groupBy(learn.alias("learn"), "label").count().collect()}
    if not sizes.get((True, 0)) or not sizes.get((True, 1)):
        toxic = sum(n for (_, label), n in sizes.items() if label) / max(1, sum(sizes.values()))
        rate = float(np.clip(toxic, 1e-3, 1 - 1e-3))
        size = len(WIDTHS) * FILTERS
        return ToxicityModel(np.zeros((1 << BITS, DIM), np.float32), [np.zeros((w, DIM, FILTERS), np.float32) for w in WIDTHS],
                             np.zeros(size, np.float32), np.zeros(size, np.float32), float(np.log(rate / (1 - rate))), languages)
    tasks = -(-sum(sizes.values()) // TASK_TEXTS)
    kept = labelled.repartition(tasks, "_u").sortWithinPartitions("_u", "packed").persist(StorageLevel.DISK_ONLY)
    rows = kept.select(unpacked(F.col("packed")).alias("text"), "label", "_u")
    model = train_on_all(rows.where(learn))
    model.languages = languages
    both = sizes.get((False, 0)) and sizes.get((False, 1))
    names = sorted(languages.languages) + [UNKNOWN]
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        counts = np.zeros((len(names) * BINS, 2))
        for b in batches:
            p = np.clip(probabilities(b["text"].tolist(), shared.value).astype(np.float64), 1e-12, 1 - 1e-12)
            place = ((np.log(p / (1 - p)) + MOST_ODDS) * STEPS).astype(np.int64)
            spoken = classify(b["text"], languages)["lang_pred"].map(names.index).to_numpy()
            np.add.at(counts, (spoken * BINS + place, b["label"]), 1)
        return counts

    counts = summed(rows.where(~learn) if both else rows, scores, (len(names) * BINS, 2)).reshape(len(names), BINS, 2)
    kept.unpersist()
    model.threshold = best_threshold(counts.sum(axis=0))
    for name, mine in zip(names, counts):
        if mine[:, 1].sum() >= min_positive and mine[:, 0].any():
            model.thresholds[name] = best_threshold(mine)
    return model


def toxicity_of(docs: DataFrame, text: Column, model: ToxicityModel, cut: float) -> Column:
    """Score from 0 to 1 for each whole text, with the language's threshold moved to ``cut``.

    NULL counts as empty; texts without a word get the score of an empty text.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value
        for texts in batches:
            spoken = classify(texts, m.languages)["lang_pred"]
            yield moved_to_cut(pd.Series(probabilities(texts, m)), spoken.map(m.thresholds).fillna(m.threshold), cut)

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(predict, "double")(text)
