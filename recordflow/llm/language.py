"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of hashed n-grams per language are summed over all labelled
documents.  The matrix of log probabilities (languages by buckets) is
broadcast, and each batch of texts is scored as a sparse matrix in compressed
rows: the n-gram buckets of all texts in one array, with the place where each
text begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.text import Block, blocks, lower_table, mix
from recordflow.session import ship_package

UNKNOWN = "und"
ORDERS = (1, 2, 3)
BITS = 15


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_prob: np.ndarray  # languages by buckets, float32; the last bucket is for no n-gram and has 0
    log_prior: np.ndarray


def _ngram_buckets(chars: np.ndarray, ends: np.ndarray, order: int) -> np.ndarray:
    """Bucket of the n-gram that begins at each character; those that would reach past the end of their text get the last one."""
    h = np.full(len(chars), order, np.uint64)
    for i in range(order):
        h *= np.uint64(0x100000001B3)
        h[: len(chars) - i] += chars[i:]
    buckets = mix(h, BITS)
    sizes = np.diff(ends, prepend=0)
    for i in range(1, order):
        buckets[ends[sizes >= i] - i] = 1 << BITS
    return buckets


def _letters(block: Block) -> np.ndarray:
    return lower_table()[block.raw]


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Non-zero n-gram counts per language of one task's documents."""
    totals: dict[str, np.ndarray] = {}
    for pdf in batches:
        for language, texts in pdf.groupby("lang")["text"]:
            mine = totals.setdefault(language, np.zeros(1 << BITS, np.int64))
            for block in blocks(texts):
                chars = _letters(block)
                for order in ORDERS:
                    mine += np.bincount(_ngram_buckets(chars, block.ends, order), minlength=(1 << BITS) + 1)[:-1]
    for language, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": language, "bucket": used, "n": counts[used]})


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from all documents, whole, that have a language and a text; without any the model knows no language."""
    spark = docs.sparkSession
    ship_package(spark)
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((0, (1 << BITS) + 1), np.float32), np.zeros(0, np.float32))
    counted = (
        labelled.mapInPandas(_counts, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = tuple(sorted(sizes))
    counts = np.full((len(languages), 1 << BITS), smoothing)
    place = {lang: i for i, lang in enumerate(languages)}
    counts[counted["lang"].map(place).to_numpy(np.int64), counted["bucket"].to_numpy(np.int64)] += counted["n"]
    prior = np.array([sizes[lang] for lang in languages], float)
    return LanguageModel(
        languages,
        np.pad(np.log(counts / counts.sum(axis=1, keepdims=True)), ((0, 0), (0, 1))).astype(np.float32),
        np.log(prior / prior.sum()).astype(np.float32),
    )


def has_letter(text: str | None) -> bool:
    return isinstance(text, str) and any(map(str.isalpha, text))


def classify(texts: pd.Series, model: LanguageModel) -> pd.DataFrame:
    """Most probable language of each text and its posterior probability, whatever texts stand beside it.

    Letters above U+1FFFF tell a text from one without letters, but count as spaces in its n-grams.
    """
    n, k = len(texts), len(model.languages)
    score = np.tile(model.log_prior.astype(np.float64), (n, 1))
    lettered = np.zeros(n, bool)
    for block in blocks(texts):
        chars = _letters(block)
        np.logical_or.at(lettered, block.rows, np.maximum.reduceat(chars, block.starts) > 32)
        for order in ORDERS:
            buckets = _ngram_buckets(chars, block.ends, order)
            for j in range(k):
                np.add.at(score[:, j], block.rows, np.add.reduceat(model.log_prob[j][buckets], block.starts, dtype=np.float64))
    if not k:
        return pd.DataFrame({"lang_pred": [UNKNOWN] * n, "score": np.zeros(n)})
    for i in np.flatnonzero(~lettered):  # rare letters are not in the table
        lettered[i] = has_letter(texts.iloc[i])
    best = score.argmax(axis=1)
    posterior = 1 / np.exp(np.minimum(score - score.max(axis=1, keepdims=True), 0)).sum(axis=1)
    names = np.array(model.languages, object)[best]
    return pd.DataFrame({"lang_pred": np.where(lettered, names, UNKNOWN), "score": np.where(lettered, posterior, 0.0)})


def with_letters(docs: DataFrame, text: Column) -> Column:
    """True for each text that has a letter; NULL has none."""
    ship_package(docs.sparkSession)

    def check(texts: pd.Series) -> pd.Series:
        return texts.map(has_letter).astype(bool)

    check.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(check, "boolean")(text)


def language_of(docs: DataFrame, text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    A text that is NULL, empty or has no letter gets ``und`` with score 0.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield classify(texts, shared.value)

    # The annotations of a nested function are read by Spark to choose the Arrow protocol.
    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    # Marked so, the function runs once per text even where a filter and a column both use its result.
    return F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()(text)
