"""Mixing sources to target token counts by entropy balancing.

Every document gets a rate: how often the mix should take it.  Among all
rates that give each source its target number of words, entropy balancing
picks those closest to one in relative entropy.  They have the form
``exp(x * size)`` with one multiplier ``x`` per source, held at a largest
rate.  The multipliers solve a convex dual problem: each Newton iteration sums the
taken words and their slope per source over a distributed histogram of
sizes.  Rates are then rounded to whole copies, largest documents first,
carrying the rounding error on to smaller ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.storage import settled
from recordflow.session import ship_package

BLOCK_DOCUMENTS = 5000  # documents rounded together; a large source has many blocks
BROADCAST_SOURCES = 100_000  # tables with one row per source are broadcast up to this many rows, else joined by shuffle


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, NULL last, take the ``weights`` in turn and
    share ``share`` times all words by weight.  No target exceeds ``most`` times its source;
    what is cut off goes to the others by weight.  The table has one row per source.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limit = most * F.col("source_size")
    rows = sizes.withColumn("_w", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn("_full_at", limit / F.col("_w"))
    everything = Window.partitionBy()
    before = Window.orderBy("_full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    # The words a unit of weight gets once all sources that fill up earlier are full.
    level = (
        (share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        / (F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0.0)))
    )
    rows = rows.withColumn("_level", level)
    unit = F.max(F.when(F.col("_full_at") >= F.col("_level"), F.col("_level"))).over(everything)
    target = F.least(limit, F.coalesce(unit, F.lit(float("inf"))) * F.col("_w"))
    return rows.select("source", "source_size", target.alias("target"))


def _rate(most: float) -> Column:
    return F.exp(F.least(F.col("x") * F.col("size") / F.col("scale"), F.lit(float(np.log(most)))))


def solve_tilts(histogram: DataFrame, targets: DataFrame, most: float, tolerance: float = 1e-4, rounds: int = 40) -> DataFrame:
    """``targets`` with the multiplier ``x`` and the ``scale`` of sizes for each source.

    ``histogram`` holds ``source``, ``size`` (above 0) and the number ``n`` of
    such documents.  A step that leaves the interval known to hold the
    solution is replaced by its middle.
    """
    spread = histogram.groupBy("source").agg(
        (F.sum(F.col("n") * F.col("size") * F.col("size")) / F.sum(F.col("n") * F.col("size"))).alias("scale"), F.min("size").alias("least"))
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    full = F.col("target") >= most * F.col("source_size") * (1 - 1e-9)
    top = F.log(F.lit(most)) * F.col("scale") / F.col("least")
    state = settled(
        targets.alias("t").join(spread.alias("s"), same).select("t.source", "source_size", "target", "scale", "least")
        .withColumn("high", F.when(F.col("target") > F.col("source_size"), top).otherwise(F.lit(0.0)))
        .withColumn("low", F.when(F.col("target") > F.col("source_size"), F.lit(0.0)).otherwise(F.lit(-1e6)))
        .withColumn("x", F.when(full, F.col("high")).otherwise(F.lit(0.0))))
    names = state.columns
    for _ in range(rounds):
        taken = F.col("n") * F.col("size") * _rate(most)
        free = F.col("x") * F.col("size") / F.col("scale") < float(np.log(most))
        sums = (
            histogram.alias("s").join(state.alias("t"), same).groupBy("t.source")
            .agg(*[F.first(c).alias(c) for c in names if c != "source"], F.sum(taken).alias("got"),
                 F.sum(F.when(free, taken * F.col("size") / F.col("scale")).otherwise(0.0)).alias("slope"))
            .withColumn("gap", F.col("got") - F.col("target"))
            .withColumn("low", F.when(F.col("gap") < 0, F.col("x")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("gap") > 0, F.col("x")).otherwise(F.col("high")))
        )
        newton = F.col("x") - F.col("gap") / F.nullif(F.col("slope"), F.lit(0.0))
        inside = (newton >= F.col("low")) & (newton <= F.col("high"))
        done = F.abs("gap") <= tolerance * F.col("target")
        # Sums of doubles differ in their last digits from run to run; rounding keeps that out of the result.
        state = settled(sums.withColumn("done", done).withColumn(
            "x", F.when(done, F.col("x")).otherwise(F.round(F.when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2), 9))))
        if state.where(~F.col("done")).isEmpty():
            break
        state = state.select(*names)
    return state.select(*names)


def _rounded(most: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["size", "_id", "_hash"], ascending=[False, True, True], kind="stable")
        owed, copies = 0.0, np.zeros(len(pdf), np.int64)
        for i, (size, rate) in enumerate(zip(pdf["size"].to_numpy(), pdf["rate"].to_numpy())):
            if size:
                owed += size * rate
                copies[i] = min(most, max(0, int(np.floor(owed / size + 0.5))))
                owed -= size * copies[i]
            else:
                copies[i] = 1
        return pdf[["_id", "_hash", "source", "size", "source_size", "target"]].assign(copies=copies)

    return run


def mixture(docs: DataFrame, size: Column, text_hash: Column, weights: Sequence[float], share: float, most: int,
            id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """One row per document: ``_id``, ``_hash``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` (0 to ``most``).

    Documents without words have size 0 and are taken once.  The same rows give the same copies on every run.
    """
    ship_package(docs.sparkSession)
    rows = settled(docs.select(F.col(id_col).alias("_id"), text_hash.alias("_hash"), F.col(source_col).alias("source"), size.alias("size")))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = settled(source_targets(sources.select("source", "source_size"), weights, share, most))
    histogram = settled(rows.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    few = targets.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    tilts = solve_tilts(histogram, targets, most).select(F.col("source").alias("tilted"), "x", "scale")
    plan = (
        targets.join(sources.select(F.col("source").alias("counted"), "documents"), F.col("source").eqNullSafe(F.col("counted")))
        .join(tilts, F.col("source").eqNullSafe(F.col("tilted")), "left")
        .select(F.col("source").alias("planned"), "source_size", "target", "documents", F.coalesce("x", F.lit(0.0)).alias("x"),
                F.coalesce("scale", F.lit(1.0)).alias("scale"))
    )
    rated = rows.join(F.broadcast(plan) if few else plan, F.col("source").eqNullSafe(F.col("planned"))).withColumn("rate", _rate(most)).withColumn(
        "block", F.pmod(F.xxhash64("_id", "_hash"), F.ceil(F.col("documents") / BLOCK_DOCUMENTS)))
    return rated.select("_id", "_hash", "source", "size", "source_size", "target", "rate", "block").groupBy("source", "block").applyInPandas(
        _rounded(most), rows.schema.simpleString()[7:-1].replace(":", " ") + ", source_size long, target double, copies long")


def take_mixture(docs: DataFrame, size: Column, weights: Sequence[float], share: float, most: int,
                 text_col: str = "text", id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it.

    Rows that repeat with the same id and text are each taken as often as they are on average.
    """
    text_hash = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    copies = (
        mixture(docs, size, text_hash, weights, share, most, id_col, source_col)
        .groupBy(F.col("_id").alias("_taken_id"), F.col("_hash").alias("_taken_hash")).agg(F.round(F.avg("copies")).cast("int").alias("_copies"))
        .where("_copies > 0")
    )
    # The columns of ``docs`` travel as one, so they may have any names.
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), text_hash.alias("_hash"))
    match = F.col("_id").eqNullSafe(F.col("_taken_id")) & (F.col("_hash") == F.col("_taken_hash"))
    return rows.join(copies, match).select("_row", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")
