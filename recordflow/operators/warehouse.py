"""Loading change feeds into warehouse snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from recordflow.functions.latest import greatest_per_key
from recordflow.operators.claims import CLAIM_COLUMNS, CURRENT_ROW_ORDER
from recordflow.sources.versioned import read_latest, write_version


def merge_latest(previous: DataFrame | None, changes: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """The current row per key over a previous snapshot plus new changes.

    The current row is the one greatest in ``order`` (NULL lowest, then the
    greatest row).  When that is a total order on rows, merging is
    associative and idempotent: replays, any batch split and any arrival
    order give the same snapshot.
    """
    rows = changes if previous is None else previous.select(*changes.columns).unionByName(changes)
    return greatest_per_key(rows, keys, order)


def merge_claims(previous: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The current row per claim over a previous snapshot plus new changes.

    The current-row rule is a total order on rows, so merging is associative
    and idempotent: replays, any batch split and any arrival order give the
    same snapshot.
    """
    return merge_latest(previous, changes.select(*CLAIM_COLUMNS), ["CID"], CURRENT_ROW_ORDER)


def warehouse_load(spark: SparkSession, changes: DataFrame, target: str) -> DataFrame:
    """Merge ``changes`` into the snapshot at ``target`` as a new table version.

    Returns the new snapshot, read back from storage, so its lineage starts
    at the written files.
    """
    snapshot = merge_claims(read_latest(spark, target), changes)
    path = write_version(spark, snapshot, target)
    return spark.read.parquet(path)
