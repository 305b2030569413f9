"""Handing open claims over to other handlers, with even workloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.ids import gapless_ids
from recordflow.operators.claims import OPEN, current_claims
from recordflow.session import ensure_checkpoint_dir

OFFICER = "claims_officer"


def open_claims_handover(admins: DataFrame, claims: DataFrame) -> DataFrame:
    """Open claims whose handler is missing, unknown or inactive, each with the active claims officer who takes it.

    Officers with the least open claims are filled up to a common level, as
    water fills a basin.  In order of workload and EID each takes a run of
    consecutive places, and the claims, numbered by CID, fill the places.  The
    start of every run follows from the officer's rank and the totals of the
    workloads below, so neither claims nor officers pass through one task.
    ``new_EID`` is NULL where there are no officers.
    """
    ensure_checkpoint_dir(claims.sparkSession)
    opened = current_claims(claims).where(F.col("Status") == OPEN).select("CID", "EID")
    staff = admins.groupBy("EID").agg(
        F.max("active").alias("active"), F.max(F.col("active") & (F.col("role") == OFFICER)).alias("officer"))
    handlers = staff.join(opened.groupBy("EID").agg(F.count(F.lit(1)).alias("n_open")), "EID", "full").select(
        "EID", F.coalesce("active", F.lit(False)).alias("active"), F.coalesce("officer", F.lit(False)).alias("officer"),
        F.coalesce("n_open", F.lit(0)).alias("n_open")).checkpoint()
    moved = opened.join(handlers.where("active").select("EID"), "EID", "left_anti")
    n_moved = handlers.where("not active").agg(F.coalesce(F.sum("n_open"), F.lit(0))).first()[0]

    # One row per workload that occurs, with the officers below it and their claims.
    below = Window.orderBy("n_open").rowsBetween(Window.unboundedPreceding, -1)
    loads = handlers.where("officer").groupBy("n_open").agg(F.count(F.lit(1)).alias("n")).select(
        "n_open", "n", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("n_below"),
        F.coalesce(F.sum(F.col("n") * F.col("n_open")).over(below), F.lit(0)).alias("open_below"))
    filled = loads.where(F.col("n_open") * F.col("n_below") - F.col("open_below") <= n_moved)
    takers, held = filled.agg(F.sum("n"), F.sum(F.col("n") * F.col("n_open"))).first()
    if not takers or not n_moved:
        return moved.select("CID", F.col("EID").alias("old_EID"), F.lit(None).cast("bigint").alias("new_EID"))
    level, one_more = divmod(n_moved + held, takers)

    ranked = gapless_ids(handlers.where("officer").select("n_open", "EID"), ["n_open", "EID"], -1, "rank").join(filled, "n_open")
    rank, load = F.col("rank"), F.col("n_open")
    held_before = F.col("open_below") + (rank - F.col("n_below")) * load
    runs = ranked.select(
        F.col("EID").alias("new_EID"), (rank * level - held_before + F.least(rank, F.lit(one_more))).alias("start"),
        (level - load + F.when(rank < one_more, 1).otherwise(0)).alias("takes")).where("takes > 0")
    # Places are matched in blocks as long as a usual run, so a block holds few runs.
    block = max(1, n_moved // takers)
    in_blocks = runs.select("new_EID", "start", "takes", F.explode(F.expr(
        f"sequence(start div {block}, (start + takes - 1) div {block})")).alias("block"))
    placed = gapless_ids(moved.select("CID", "EID"), ["CID"], -1, "place").withColumn("block", F.expr(f"place div {block}"))
    return placed.join(in_blocks, "block").where("place >= start and place < start + takes").select(
        "CID", F.col("EID").alias("old_EID"), "new_EID")
