"""Exact de-duplication by sorting whole texts.

Sampled splitters deal the normalised texts out by range, each range is
sorted (spilling to disk where needed), and equal texts end up next to each
other.  One pass over each range compares every text in full with the one
before it.  The document's id is part of the splitters, so a text shared by a
large part of all rows is spread over many ranges; the first and last texts
of neighbouring ranges are compared afterwards to join such a group again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.storage import keep_decided, settled
from recordflow.llm.text import ascii_lower
from recordflow.session import ship_package

# Splitters hold this many leading characters and a hash of the whole text, which bounds what the driver samples.
SPLITTER_CHARS = 32

_RUNS = "part int, run long, opens boolean, id long, text_sha256 string, edge string"


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in one sorted range.

    Besides a row per document there are two rows that carry the range's
    first and last text in ``edge``.
    """
    part = TaskContext.get().partitionId()
    run, last = -1, None

    def rows(runs, opens, ids, sha, edge) -> pa.RecordBatch:
        n = len(runs)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, part, np.int32)), pa.array(runs, pa.int64()), pa.array(opens, pa.bool_()),
             ids, sha, edge], names=["part", "run", "opens", "id", "text_sha256", "edge"])

    def edge_row(text: str) -> pa.RecordBatch:
        return rows([run], [None], pa.nulls(1, pa.int64()), pa.nulls(1, pa.string()), pa.array([text], pa.string()))

    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        ids, text, sha = batch.columns
        opens = np.ones(n, bool)
        opens[0] = last is None or text[0].as_py() != last
        if n > 1:
            opens[1:] = pc.not_equal(text.slice(1), text.slice(0, n - 1)).to_numpy(zero_copy_only=False)
        numbers = run + np.cumsum(opens)
        if last is None:
            run = 0
            yield edge_row(text[0].as_py())
        run, last = int(numbers[-1]), text[n - 1].as_py()
        yield rows(numbers, opens, ids.cast(pa.int64()), sha.cast(pa.string()), pa.nulls(n, pa.string()))
    if last is not None:
        yield edge_row(last)


def _continued(runs: DataFrame) -> DataFrame:
    """For each range whose first text continues the range before: the range and run where that text began.

    There are two edge rows per range, so this table is as small as the number of ranges.
    """
    ends = (
        runs.where(F.col("edge").isNotNull()).groupBy("part")
        .agg(F.max("run").alias("last_run"), F.collect_list(F.struct("run", "edge")).alias("edges"))
        .select("part", "last_run",
                F.expr("edges[0].edge").alias("one"), F.expr("edges[1].edge").alias("two"),
                F.expr("edges[0].run <= edges[1].run").alias("ordered"))
        .select("part", "last_run", F.expr("if(ordered, one, two)").alias("first_text"), F.expr("if(ordered, two, one)").alias("last_text"))
    )
    by_part = Window.orderBy("part")
    joined = ends.withColumn("joins", F.coalesce(F.col("first_text") == F.lag("last_text").over(by_part), F.lit(False)))
    begins = F.when(~(F.col("joins") & (F.col("last_run") == 0)), F.struct("part", "last_run"))
    before = by_part.rowsBetween(Window.unboundedPreceding, -1)
    return (
        joined.withColumn("origin", F.last(begins, ignorenulls=True).over(before)).where("joins")
        .select("part", F.lit(0).cast("long").alias("run"), F.col("origin.part").alias("root_part"), F.col("origin.last_run").alias("root_run"))
    )


def _across_ranges(groups: DataFrame, continued: DataFrame) -> DataFrame:
    """Runs whose text goes on in another range, with their whole group's ``keep_id`` and ``group_size``.

    ``first`` marks the run where the text begins.  At most two runs of a
    range take part, so this table is as small as the number of ranges.
    """
    begins = continued.select(F.col("root_part").alias("part"), F.col("root_run").alias("run"), "root_part", "root_run").distinct()
    pieces = groups.join(F.broadcast(continued.unionByName(begins)), ["part", "run"])
    root = Window.partitionBy("root_part", "root_run")
    return pieces.select(
        "part", "run", F.max("run_keep_id").over(root).alias("keep_id"), F.sum("run_size").over(root).alias("group_size"),
        ((F.col("part") == F.col("root_part")) & (F.col("run") == F.col("root_run"))).alias("first"))


def text_groups(docs: DataFrame, text: Column, id_col: str = "doc_id", partitions: int | None = None) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    ``text`` is the normalised text to compare, never NULL.  Columns: the id,
    ``keep_id`` (largest id of the group), ``group_size``, ``kept`` (true for
    exactly one row of each group, the one with the largest id) and
    ``text_sha256``.  NULL ids rank lowest.  Of rows that repeat with the same
    id and text one is kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranges = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    newest = F.col("_id").desc_nulls_last()
    order = [F.col("_head"), F.col("_hash")]
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text")).select(
        "*", F.substring("_text", 1, SPLITTER_CHARS).alias("_head"), F.xxhash64("_text").alias("_hash"))
    ranged = rows.repartitionByRange(ranges, *order, newest).sortWithinPartitions(*order, "_text", newest)
    runs = settled(ranged.select("_id", "_text", F.sha2("_text", 256).alias("_sha")).mapInArrow(_neighbours, _RUNS))
    rows_of = runs.where(F.col("edge").isNull())
    # A run is at most one range long, so neither this join nor its groups grow with a group of copies.
    groups = rows_of.groupBy("part", "run").agg(F.max("id").alias("run_keep_id"), F.count(F.lit(1)).alias("run_size"))
    across = F.broadcast(_across_ranges(groups, _continued(runs)))
    return (
        rows_of.join(groups, ["part", "run"]).join(across, ["part", "run"], "left")
        .select(F.col("id").alias(id_col), F.when(F.col("first").isNull(), F.col("run_keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                F.coalesce("group_size", "run_size").alias("group_size"),
                (F.col("opens") & F.coalesce("first", F.lit(True))).alias("kept"), "text_sha256")
    )


def drop_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one row for each text, compared without regard to the case of A-Z."""
    text = ascii_lower(F.col(text_col))
    groups = text_groups(docs, text, id_col)
    return keep_decided(docs, {id_col: F.col(id_col), "text_sha256": F.sha2(text, 256)}, groups)
