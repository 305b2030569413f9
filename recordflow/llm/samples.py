"""Labelled documents, and sums over all of them, for fitting models."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.session import ship_package


def _packed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: zlib.compress(t, 1))


def _unpacked(texts: pd.Series) -> pd.Series:
    return texts.map(zlib.decompress)


def unpacked(packed: Column) -> Column:
    """The texts that ``labelled_texts`` packed."""
    return F.pandas_udf(_unpacked, "binary")(packed).cast("string")


def labelled_rows(rows: DataFrame, labels: DataFrame, label_col: str, learn: Column, id_col: str = "doc_id") -> DataFrame:
    """Every labelled row, with ``label`` and ``_u``, a repeatable uniform number, in place of its id.

    Only rows where ``learn``, a condition on the id, is true take part; NULL
    labels are left out, and an id labelled twice counts once, with its largest
    label.  Where labels are too many to broadcast, ``rows`` are moved to them, so
    they should carry no whole text.
    """
    truth = (
        labels.where(F.col(label_col).isNotNull()).groupBy(id_col)
        .agg(F.max(F.col(label_col)).cast("int").alias("label")).where(learn)
    )
    uniform = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(learn).join(truth, id_col).withColumn("_u", uniform).drop(id_col)


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, learn: Column,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every labelled document as ``labelled_rows`` finds them, its whole text compressed in ``packed``.

    NULL counts as empty.  Texts stay compressed while they are moved and kept;
    ``unpacked`` gives them back.  Labels are never broadcast, so disk use keeps
    in proportion to the texts at every size.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(id_col, F.pandas_udf(_packed, "binary")(text).alias("packed"))
    return labelled_rows(rows.hint("merge"), labels, label_col, learn, id_col)


def summed(rows: DataFrame, measure: Callable[[Iterator[pd.DataFrame]], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The matrices of ``shape`` that ``measure`` gives for the rows of each task, added up.

    Only matrix rows with a value other than zero leave a task.  Values are
    rounded to 2**-24, so the sum is the same in whatever order tasks end.
    """
    names = [f"v{i}" for i in range(shape[1])]

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.round(measure(batches) * 2.0 ** 24) / 2 ** 24
        used = np.flatnonzero(found.any(axis=1))
        out = pd.DataFrame(found[used], columns=names)
        out.insert(0, "place", used)
        yield out

    total = (
        rows.mapInPandas(part, ", ".join(["place long"] + [f"{n} double" for n in names]))
        .groupBy("place").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    )
    out = np.zeros(shape)
    out[total["place"].to_numpy(np.int64)] = total[names].to_numpy()
    return out


def moved_to_cut(p: pd.Series, threshold: pd.Series, cut: float) -> pd.Series:
    """Scores in 0 to 1 stretched piecewise so that ``threshold`` lands on ``cut``; the order within one threshold is kept."""
    t = threshold.clip(1e-6, 1 - 1e-6)
    return (p / t * cut).where(p < t, cut + (p - t) / (1 - t) * (1 - cut)).clip(0, 1)
