"""Estimating what will still be approved on claims already made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.claims import APPROVED, claim_status_history


def month_number(ts: Column) -> Column:
    """Months since year 0."""
    return F.year(ts) * 12 + F.month(ts) - 1


def approved_by_age(versions: DataFrame) -> DataFrame:
    """Per month of origin and age in months: the amount approved by the end of that month of age.

    A version of a claim adds its amount in the month it takes effect and
    takes it back in the month its successor does, so each claim version is
    read once and only sums per month and age are added up over time.
    Changes dated before the month of origin count as of age 0.
    """
    def move(ts: str, sign: int) -> Column:
        return F.struct(F.greatest(month_number(F.col(ts)) - F.col("origin"), F.lit(0)).alias("age"), F.lit(sign).alias("sign"))

    moves = versions.where((F.col("Status") == APPROVED) & F.col("amount").isNotNull()).select(
        "origin", "amount", "valid_to", F.inline(F.array(move("valid_from", 1), move("valid_to", -1)))
    ).where((F.col("sign") == 1) | F.col("valid_to").isNotNull())
    changes = moves.groupBy("origin", "age").agg(F.sum(F.col("amount") * F.col("sign")).alias("change"))
    ages = versions.select("origin", "last_month").distinct().select(
        "origin", F.explode(F.sequence(F.lit(0), F.col("last_month") - F.col("origin"))).alias("age"))
    so_far = Window.partitionBy("origin").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ages.join(changes, ["origin", "age"], "left").select(
        "origin", "age", F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("double").alias("approved"))


def claims_reserve_estimate(claims: DataFrame) -> DataFrame:
    """Chain-ladder estimate: approved amounts per month of origin, carried on by the growth of earlier months.

    The month of origin is that in which the claim was created, by its current
    version.  Growth from one age to the next is taken over all months that
    have reached the next age.  Claims created after the last change in the
    feed are left out.
    """
    by_claim = Window.partitionBy("CID")
    history = claim_status_history(claims).select(
        "CID", "Status", F.col("CAmt").try_cast("decimal(28,6)").alias("amount"), "valid_from", "valid_to", "is_current",
        month_number(F.max(F.when(F.col("is_current"), F.col("created_on"))).over(by_claim)).alias("origin"))
    last = claims.agg(month_number(F.max("updated_on")).alias("last_month"))
    versions = history.join(F.broadcast(last), F.col("origin") <= F.col("last_month"))  # one row on the right

    amounts = approved_by_age(versions)
    aged = Window.partitionBy("origin").orderBy("age")
    steps = amounts.withColumn("next", F.lead("approved").over(aged)).where("next is not null").groupBy("age").agg(
        F.sum("next").alias("later"), F.sum("approved").alias("sooner"))
    growth = steps.select("age", F.when(F.col("sooner") > 0, F.col("later") / F.col("sooner")).otherwise(1.0).alias("growth"))
    onwards = Window.orderBy(F.col("age").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per age
    to_come = growth.select("age", F.product("growth").over(onwards).alias("factor"))

    n_claims = versions.where("is_current").groupBy("origin").agg(F.count(F.lit(1)).alias("n_claims"))
    reached = amounts.groupBy("origin").agg(F.max("age").alias("age"), F.max_by("approved", "age").alias("approved_amount"))
    expected = F.col("approved_amount") * F.coalesce("factor", F.lit(1.0))
    return n_claims.join(reached, "origin").join(to_come, "age", "left").select(
        F.make_date(F.floor(F.col("origin") / 12).cast("int"), F.col("origin") % 12 + 1, F.lit(1)).alias("origin_month"), "n_claims",
        "approved_amount", expected.alias("expected_amount"), F.round(expected - F.col("approved_amount"), 2).alias("reserve"))
