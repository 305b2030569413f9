"""Drawing documents that resemble a target collection, by importance resampling.

Word runs are hashed into buckets.  A bucket's gain is the log ratio of its
share in the target to its share in the corpus, and a document weighs the sum
of its buckets' gains.  Gumbel noise on the weights turns the highest scores
into a draw without replacement.  The cut-off among the scores is found by
bisection: each job counts exactly how many documents reach a few thresholds.
Only the drawn documents are sorted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.storage import stored
from recordflow.session import ship_package

BUCKETS = 10_000
LONGEST_RUN = 3
HALVINGS = 4  # steps of the bisection that one counting job covers
_READ_BYTES = 1 << 20

# ASCII letters in lower case, digits and every byte of other characters make words; all else separates them.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_BREAK = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


def _run_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """For each stretch of a text: its number of new words, and the bucket of every run of words that ends in it."""
    start, tail = 0, []
    while start < len(text):
        gap = _BREAK.search(text, start + _READ_BYTES)
        end = gap.start() if gap else len(text)
        new = text[start:end].translate(_WORD_BYTES).split()
        start = end
        if not new:
            continue
        words = tail + new
        hashes = list(map(crc32, words))
        spaced = [b" " + w for w in words]
        found = hashes[len(tail):]
        for n in range(1, LONGEST_RUN):
            # The checksum of a longer run goes on from that of the run one word shorter.
            hashes = list(map(crc32, spaced[n:], hashes))
            found += hashes[max(0, len(tail) - n):]
        yield len(new), np.array(found, np.int64) % BUCKETS
        tail = words[1 - LONGEST_RUN:]


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[bytes]:
    for value in batch.column(column).cast(pa.large_binary()):
        yield value.as_py() or b""


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in _texts(batch, 0):
            for _, found in _run_buckets(text):
                total += np.bincount(found, minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    ship_package(docs.sparkSession)
    counts = np.zeros(BUCKETS, np.int64)
    for r in docs.select(text_col).mapInArrow(_counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in target and corpus, in whole thousandths, rounded down."""
    everything, wanted = float(corpus.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (everything + BUCKETS) / ((s + 1.0) * (wanted + BUCKETS))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighed(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``_id``, ``_words``, ``n_features`` and ``weight`` of every document; NULL texts have no words."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(_texts(batch, 1)):
                for words, found in _run_buckets(text):
                    out[:, i] += words, len(found), shared.value[found].sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, out)], names=["_id", "_words", "n_features", "weight"])

    return docs.select(id_col, text_col).mapInArrow(run, "_id long, _words long, n_features long, weight long")


def cut_off(rows: DataFrame, value: Column, wanted: int) -> tuple[int, int]:
    """The largest threshold that at least ``wanted`` rows reach, and the number of rows above it.

    ``value`` is a whole number, never NULL; there are at least ``wanted`` rows, and at least one.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    above = 0  # rows with a value over ``high``
    while low < high:
        parts = 1 << HALVINGS
        cuts = sorted({low + (high - low + 1) * i // parts for i in range(1, parts)} - {low})
        reached = rows.agg(*[F.count(F.when(value >= c, 1)).alias(str(i)) for i, c in enumerate(cuts)]).first()
        k = sum(n >= wanted for n in reached)  # fewer rows reach a larger cut
        if k < len(cuts):
            high, above = cuts[k] - 1, reached[k]
        if k:
            low = cuts[k - 1]
    return low, above


def _ranked(drawn: DataFrame, order: list[Column]) -> DataFrame:
    """``drawn`` with ``rank`` from 1 in the given order: rows are dealt out by range, and each range is numbered on its own."""
    ranges = int(drawn.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The generated id has the partition in its upper 31 bits and counts up from 0 within it.
    placed = stored(drawn.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()))
    part, inside = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    before = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(before), part == F.col("_part")).withColumn("rank", inside + F.col("_before") + 1)


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the documents with ``least_words`` words or more are drawn,
    rounded down: those with the highest scores, smaller ids first among equals
    and NULL ids last.  ``rank`` counts them from 1 and is NULL for all others.
    The noise in a score depends only on ``seed`` and id, so a rerun draws the same documents.
    Ids are whole numbers.  Repeated rows are each weighed and drawn on their own.  Without any
    document the result is empty; an empty target leaves only the corpus to set the gains.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(weighed(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + noise))

    long_enough = scored.where(F.col("_words") >= least_words)
    wanted = percent * long_enough.count() // 100
    # Larger for smaller ids; NULL comes last.
    early = F.coalesce(F.bitwise_not("_id"), F.lit(-(1 << 63)))
    result = [F.col("_id").alias(id_col), "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    score, above = cut_off(long_enough, F.col("score"), wanted)
    tied, _ = cut_off(long_enough.where(F.col("score") == score), early, wanted - above)
    drawn = (F.col("_words") >= least_words) & ((F.col("score") > score) | ((F.col("score") == score) & (early >= tied)))
    ranked = _ranked(scored.where(drawn), [F.col("score").desc(), F.col("_id").asc_nulls_last()])
    # Rows that repeat the last id drawn may go beyond the number wanted.
    rank = F.when(F.col("rank") <= wanted, F.col("rank"))
    return ranked.select(*result, rank.alias("rank")).unionByName(scored.where(~drawn).select(*result, F.lit(None).cast("long").alias("rank")))
