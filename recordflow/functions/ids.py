"""Gapless consecutive ids over a distributed table.

A global ``row_number()`` without a partition moves every row into one
task.  Instead rows are range-partitioned on the whole sort key (the order
columns, then every other column as a tie-break), so even a value shared by
a third of the rows is spread over several ranges.  Rows are numbered within
their range in parallel and shifted by the running total of the ranges
before them, a table of one row per range.  The ranged rows are
checkpointed first, so numbering and range sizes see the same split even if
a task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordflow.session import ensure_checkpoint_dir


def gapless_ids(
    df: DataFrame, order: Sequence[str], start: int, id_col: str = "id", buckets: int | None = None
) -> DataFrame:
    """``df`` with ``id_col`` = start + rank by ``order`` (1-based, consecutive, unique).

    NULLs sort first; ties in ``order`` are broken by every other column so
    the numbering is deterministic.  Order columns may be of any sortable
    type.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sort_key = [F.col(c).asc_nulls_first() for c in [*order, *[c for c in df.columns if c not in order]]]
    ranged = df.repartitionByRange(n, *sort_key).withColumn("_bucket", F.spark_partition_id()).checkpoint()
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*sort_key)))
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: the running total before each range is a tiny window.
    offsets = sizes.select(
        "_bucket",
        F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_off"),
    )
    j = numbered.join(F.broadcast(offsets), "_bucket")
    ids = (F.lit(start) + F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn")).cast("bigint")
    return j.withColumn(id_col, ids).drop("_bucket", "_rn", "_off")
