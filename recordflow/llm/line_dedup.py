"""Dropping lines that many documents share.

Only hashes of lines are dealt out by range and sorted, with the newest
document first under each hash.  One pass over each range sees the line's first
document, which keeps it, and marks the line in all later ones.  The
documents themselves don't take part: what comes back for each is a
compressed bitmap of the lines it keeps.

A line found in a large part of all documents is spread over many ranges.
Each range then reports how many documents it saw at its two edges, and these
counts, one or two a range, settle the lines there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.storage import settled
from recordflow.llm.text import ascii_lower
from recordflow.session import ship_package

_WHITE = " \t\n\v\f\r"
_MARKS = pa.schema([
    ("id", pa.int64()), ("text_hash", pa.int64()), ("line", pa.int32()), ("h1", pa.int64()), ("h2", pa.int64()), ("docs", pa.int64())])


def line_hashes(docs: DataFrame, least_chars: int, id_col: str, text_col: str) -> DataFrame:
    """A row for every line long enough: two hashes of it, the document, a hash of its text, and the line's place from 0.

    Lines are compared without the white space around them and without regard to the case of A-Z.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("line", "_raw"))
    trimmed = lines.withColumn("_raw", F.btrim("_raw", F.lit(_WHITE))).where(F.length("_raw") >= least_chars)
    key = trimmed.withColumn("_raw", ascii_lower(F.col("_raw")))
    return key.select(F.xxhash64("_raw").alias("h1"), F.xxhash64(F.lit(1), "_raw").alias("h2"), "id", "text_hash", "line")


def _marks(rows: pa.RecordBatch, chosen: np.ndarray, edge: bool) -> pa.RecordBatch:
    """Chosen rows as lines to drop; those at an edge carry their hash, because they are not settled yet."""
    rows = rows.filter(pa.array(chosen))
    nothing = pa.nulls(rows.num_rows, pa.int64())
    h1, h2 = (rows.column("h1"), rows.column("h2")) if edge else (nothing, nothing)
    return pa.RecordBatch.from_arrays([rows.column("id"), rows.column("text_hash"), rows.column("line"), h1, h2, nothing], schema=_MARKS)


def _summary(row: pa.RecordBatch, docs: int) -> pa.RecordBatch:
    """What a range knows of the hash at its edge: the newest document there and how many there are."""
    return pa.RecordBatch.from_arrays(
        [row.column("id"), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), row.column("h1"), row.column("h2"), pa.array([docs])], schema=_MARKS)


def _changes(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Where a new hash begins, and where a new document does."""
    ids = rows.column("id")
    columns = [rows.column("h1"), rows.column("h2"), ids.fill_null(0), ids.is_null()]
    differs = np.ones((4, rows.num_rows), bool)
    for out, column in zip(differs, columns):
        values = column.to_numpy(zero_copy_only=False)
        out[1:] = values[1:] != values[:-1]
    return differs[:2].any(axis=0), differs.any(axis=0)


def _repeats(least_docs: int):
    """Task function over one range, sorted by hash and then newest document first: the lines to drop.

    Of the hash whose rows go on in the next batch, at most the lines of
    ``least_docs`` documents are held.  The range's first hash may have begun in
    the range before, and its last may go on in the next: their lines are
    given with the hash, next to a summary of each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, given = None, 0  # rows of the hash that goes on, and how many of them are dealt with
        first = True  # that hash is the range's first
        docs = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.concat_batches([held, batch])
            new_hash, new_doc = _changes(rows)
            begins = np.flatnonzero(new_hash)
            of = np.cumsum(new_hash) - 1
            seen = np.cumsum(new_doc)
            rank = seen - seen[begins][of]  # 0 for the document that keeps the line
            counts = np.diff(np.append(seen[begins], seen[-1] + 1))
            enough = counts[of] >= least_docs
            fresh = np.arange(rows.num_rows) >= given
            outer = (of == 0) & first
            yield _marks(rows, fresh & outer, edge=True)
            yield _marks(rows, fresh & ~outer & enough & (rank > 0), edge=False)
            if first and len(begins) > 1:
                yield _summary(rows.slice(0, 1), int(counts[0]))
                first = False
            done = first or enough[-1]
            open_rows = of == of[-1]
            # Once its rows are dealt with, a hash only needs to remember that it has enough documents.
            held = rows.filter(pa.array(open_rows & new_doc & (rank < least_docs) if done else open_rows))
            given = held.num_rows if done else 0
            docs = int(counts[-1])
        if held is not None:
            yield _summary(held.slice(0, 1), docs)
            if not given:
                ids = held.column("id")
                newest = ids.is_null() if not ids[0].is_valid else pc.fill_null(pc.equal(ids, ids[0]), False)
                yield _marks(held, ~newest.to_numpy(zero_copy_only=False), edge=True)

    return run


def _bitmap(lines: np.ndarray) -> bytes:
    """One bit per line up to the last that goes, set for lines that stay; all lines after these bits stay."""
    keep = np.ones(int(lines.max()) // 8 * 8 + 8, np.uint8)
    keep[lines] = 0
    return zlib.compress(np.packbits(keep).tobytes())


def kept_lines(text: str, bitmap: bytes) -> str:
    """``text`` without the lines that ``bitmap`` leaves out."""
    lines = text.split("\n")
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    return "\n".join(line for i, line in enumerate(lines) if i >= len(keep) or keep[i])


def repeated_lines(docs: DataFrame, least_chars: int, least_docs: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for every document that loses lines: ``_id``, ``_text_hash``, ``n_dropped`` and the ``bitmap`` of what it keeps.

    A line of at least ``least_chars`` characters that occurs in at least
    ``least_docs`` (2 or more) documents stays only in the one with the largest id, as often as
    it occurs there.  Lines are compared trimmed and without regard to the case of A-Z.
    Ids are whole numbers; NULL is the smallest, and rows that share an id count as one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("h1"), F.col("h2"), F.col("id").desc_nulls_last()]
    # A document's rows under one hash stay in one range, so each range can count documents on its own.
    ranged = line_hashes(docs, least_chars, id_col, text_col).repartitionByRange(ranges, *order).sortWithinPartitions(*order, "text_hash", "line")
    marks = settled(ranged.mapInArrow(_repeats(least_docs), "id long, text_hash long, line int, h1 long, h2 long, docs long"))
    # Two hashes a range at most.
    edges = (
        marks.where("h1 is not null").groupBy(F.col("h1").alias("e1"), F.col("h2").alias("e2"))
        .agg(F.sum("docs").alias("docs"), F.max("id").alias("newest")).where(F.col("docs") >= least_docs).drop("docs")
    )
    across = marks.where("h1 is not null and line is not null").join(
        F.broadcast(edges), (F.col("h1") == F.col("e1")) & (F.col("h2") == F.col("e2")) & ~F.col("id").eqNullSafe(F.col("newest")))
    gone = marks.where("h1 is null").select("id", "text_hash", "line").unionByName(across.select("id", "text_hash", "line"))

    def bitmaps(lines: pd.Series) -> pd.Series:
        return lines.map(_bitmap)

    bitmaps.__annotations__ = {"lines": pd.Series, "return": pd.Series}
    return gone.groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_text_hash")).agg(F.collect_set("line").alias("_lines")).select(
        "_id", "_text_hash", F.size("_lines").cast("long").alias("n_dropped"), F.pandas_udf(bitmaps, "binary")("_lines").alias("bitmap"))


def without_repeated_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_lines`` (before dropping), ``n_dropped`` and the ``kept`` text of every document.

    ``bitmaps`` comes from ``repeated_lines``.  A NULL or empty text is one empty line.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    joined = rows.join(bitmaps, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_text_hash")), "left")

    def keep(texts: pd.Series, maps: pd.Series) -> pd.Series:
        return pd.Series([None if m is None else kept_lines(t, m) for t, m in zip(texts, maps)], dtype=object)

    keep.__annotations__ = {"texts": pd.Series, "maps": pd.Series, "return": pd.Series}
    shortened = F.pandas_udf(keep, "string")(F.when(F.col("bitmap").isNotNull(), F.col("text")), F.col("bitmap"))
    return joined.select(
        "id", (F.regexp_count("text", F.lit("\n")) + 1).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.coalesce(shortened, F.col("text")).alias("kept"))
