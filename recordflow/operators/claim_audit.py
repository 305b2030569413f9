"""Checks over the current claims: bills claimed twice, and policies whose cover is used up.

Amounts are compared as decimals of whole cents, so limits and sums are exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.claims import APPROVED, current_claims, latest_policies


def in_cents(amount: Column) -> Column:
    """A decimal with two places; NULL where the amount is no number."""
    return amount.try_cast("decimal(20,2)")


def duplicate_claim_suspects(claims: DataFrame, days: int = 7, percent: int = 5) -> DataFrame:
    """Pairs of claims of one customer at one hospital, at most ``days`` apart and within ``percent`` of each other.

    Only amounts above zero pair.  Time is cut into periods of ``days`` and
    amounts into levels a little wider than ``percent``, so two suspects lie in
    the same or in neighbouring ones.  The later claim looks up those few cells
    by equality, and a customer with many claims is spread over their cells.
    """
    span = max(days * 86_400_000_000, 1)
    level = math.log1p(percent / 100) * 1.000001 + 1e-9
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    bills = current_claims(claims).select(
        "CID", "UID", "HEID", "PID", "CAmt", "created_on", in_cents(F.col("CAmt")).alias("amount"),
        F.timestamp_diff("MICROSECOND", epoch, F.col("created_on")).alias("t"),
    ).where("amount > 0").withColumn("period", F.expr(f"t div {span}")).withColumn(
        "level", F.floor(F.log(F.col("amount").cast("double")) / level))
    first = bills.select(
        "UID", "HEID", *[F.col(c).alias(f"first_{c}") for c in ("CID", "PID", "CAmt", "amount", "t")],
        F.explode(F.array(F.col("period"), F.col("period") + 1)).alias("period"), "level",
    ).withColumn("level", F.explode(F.array(*[F.col("level") + d for d in (-1, 0, 1)])))
    larger, smaller = F.greatest("first_amount", "amount"), F.least("first_amount", "amount")
    in_order = F.struct("first_t", "first_CID") < F.struct(F.col("t").alias("first_t"), F.col("CID").alias("first_CID"))
    return first.join(bills, ["UID", "HEID", "period", "level"]).where(
        in_order & (F.col("t") - F.col("first_t") <= days * 86_400_000_000) & (larger * 100 <= smaller * (100 + percent))
    ).select("first_CID", F.col("CID").alias("second_CID"), "UID", "HEID", F.col("first_CAmt").alias("first_amount"),
             F.col("CAmt").alias("second_amount"), (F.col("first_PID") == F.col("PID")).alias("same_policy"))


def coverage_exhaustion(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Policies whose approved claims, in order of creation, at some claim add up to more than the coverage.

    A group policy may hold a large share of all claims, so its claims are
    never put in order as a whole.  They are summed per day first.  Running
    sums over the days tell on which days the coverage can have been passed,
    and only the claims of those days are put in order, each day by itself.
    """
    approved = current_claims(claims).where((F.col("Status") == APPROVED) & F.col("PID").isNotNull()).select(
        "PID", "CID", "created_on", F.col("created_on").cast("date").alias("day"), in_cents(F.col("CAmt")).alias("amount")
    ).where("amount is not null")
    cover = latest_policies(policies).select("PID", "coverage", in_cents(F.col("coverage")).alias("cover")).where("cover is not null")

    days = approved.groupBy("PID", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("net"), F.sum(F.greatest("amount", F.lit(0))).alias("added"))
    policy = Window.partitionBy("PID")
    earlier = policy.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    placed = days.join(cover, "PID").select(
        "*", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("net_before"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.sum("net").over(policy).alias("net_total"), F.sum("n").over(policy).alias("n_total"))
    # The day that ends above the coverage is the last that can hold the claim; a refund may hide an earlier one.
    surely = F.min(F.when(F.col("net_before") + F.col("net") > F.col("cover"), F.col("day"))).over(policy)
    possible = placed.withColumn("surely", surely).where(
        (F.col("net_before") + F.col("added") > F.col("cover")) & (F.col("surely").isNull() | (F.col("day") <= F.col("surely")))
    ).drop("n", "net", "added", "surely")

    so_far = Window.partitionBy("PID", "day").orderBy("created_on", "CID").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passed = approved.join(possible, ["PID", "day"]).select(
        "*", F.sum("amount").over(so_far).alias("net_so_far"), F.count(F.lit(1)).over(so_far).alias("n_so_far")
    ).where(F.col("net_before") + F.col("net_so_far") > F.col("cover"))
    first = passed.groupBy("PID").agg(F.min(F.struct(
        "created_on", "CID", "coverage", (F.col("n_total") - F.col("n_before") - F.col("n_so_far")).alias("n_beyond"), "net_total")).alias("first"))
    return first.select("PID", "first.coverage", "first.CID", "first.created_on", "first.n_beyond",
                        F.col("first.net_total").cast("double").alias("approved_amount"))
