"""Cutting lineage and keeping whole rows by decisions made on small tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.session import ensure_checkpoint_dir, shared_dir


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that lost executors cost no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> str:
    """Write ``df`` as compressed Parquet to a new folder under the shared one, and return its path."""
    path = f"{shared_dir(df.sparkSession)}/recordflow/corpus/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder under the shared one as compressed Parquet, and read back.

    For wide rows, which a checkpoint would keep uncompressed.  The folder is
    not removed, because the result reads from it.
    """
    return df.sparkSession.read.schema(df.schema).parquet(written(df))


def keep_decided(docs: DataFrame, keys: Mapping[str, Column], decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose keys occur in ``decisions`` with ``kept`` true, one row per key.

    ``keys`` gives each key column of ``decisions`` as an expression over
    ``docs``; NULL keys match each other.  ``decisions`` has one row for each
    row of ``docs``.  Rows that repeat under one kept key are reduced to one
    of them, which costs a second pass only where such repeats exist.  The
    columns of ``docs`` travel as one, so they may have any names.
    """
    names = {f"_key_{k}": c for k, c in keys.items()}
    wanted = settled(
        decisions.groupBy(*[F.col(k).alias(f"_want_{k}") for k in keys])
        .agg(F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows"))
        .where("_kept")
    )
    match = reduce(lambda a, b: a & b, [F.col(f"_key_{k}").eqNullSafe(F.col(f"_want_{k}")) for k in keys])
    keyed = docs.select(F.struct("*").alias("_row"), *[c.alias(n) for n, c in names.items()])
    single = keyed.join(wanted.where("_rows = 1"), match, "left_semi")
    repeated = wanted.where("_rows > 1")
    if not repeated.isEmpty():
        single = single.unionByName(keyed.join(repeated, match, "left_semi").dropDuplicates(list(names)))
    return single.select("_row.*")
