"""Customer extract: latest record per customer, policy links, and one overview per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.latest import greatest_per_key
from recordflow.operators.claims import APPROVED, OPEN, current_claims, latest_policies, numeric_uid


def customer_latest_records(customers: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """One row per UID text (exactly as given): greatest updated_on, NULL lowest, then greatest rec_id.

    Merging into a previous table is the same rule over the union, so loading
    the same rows twice changes nothing.
    """
    rows = customers if previous is None else previous.select(*customers.columns).unionByName(customers)
    return greatest_per_key(rows.where(F.col("UID").isNotNull()), ["UID"], ["updated_on", "rec_id"])


def customer_policy_links(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """One row per item of each bracketed PIDs list, with the item as a PID and whether it exists.

    Lists that are not bracketed are skipped; items are split on ',' and
    stripped of spaces and tabs; an item that is not only digits (or does not
    fit 64 bits) gives a NULL PID.
    """
    p = F.col("PIDs")
    bracketed = customers.where((F.length(p) >= 2) & p.startswith("[") & p.endswith("]"))
    inner = F.expr("substring(PIDs, 2, length(PIDs) - 2)")
    listed = bracketed.select("rec_id", "UID", inner.alias("_inner")).where(
        ~F.col("_inner").rlike(r"^[ \t]*$")
    )
    items = listed.select("rec_id", "UID", F.posexplode(F.split("_inner", ",", -1)).alias("_pos", "_item"))
    item = F.regexp_replace("_item", r"^[ \t]+|[ \t]+$", "")
    parsed = items.select(
        "rec_id", "UID", (F.col("_pos") + 1).cast("int").alias("item_no"),
        F.when(item.rlike(r"\A[0-9]+\z"), item.try_cast("bigint")).alias("PID"),
    )
    known = policies.select("PID").where(F.col("PID").isNotNull()).distinct().withColumn("known", F.lit(True))
    j = parsed.join(known, "PID", "left")
    return j.select("rec_id", "UID", "item_no", "PID", F.coalesce(F.col("known"), F.lit(False)).alias("known"))


def customer_overview(customers: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per customer id found on a record, a policy or a current claim, with what each of the three holds.

    Every record, policy and claim becomes one row of the same columns, and all
    are summed per customer in one aggregation.  No join can multiply them, and
    a customer with very many claims is one row per task before the shuffle.
    """
    status = F.col("Status")
    approved = F.when(status == APPROVED, F.col("CAmt"))
    records = customers.select(numeric_uid(F.col("UID")).alias("UID"), F.lit(1).alias("record"))
    held = latest_policies(policies).select("UID", F.lit(1).alias("policy"), "premium")
    made = current_claims(claims).select(
        "UID", F.lit(1).alias("claim"), (status == OPEN).cast("int").alias("open"), (status == APPROVED).cast("int").alias("approved"),
        approved.alias("amount"), "created_on")
    parts = records.unionByName(held, allowMissingColumns=True).unionByName(made, allowMissingColumns=True)

    def total(column: str, kind: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind)

    return parts.where(F.col("UID").isNotNull()).groupBy("UID").agg(
        F.max("record").isNotNull().alias("has_record"),
        total("policy", "bigint").alias("n_policies"), total("premium", "double").alias("premium"),
        total("claim", "bigint").alias("n_claims"), total("open", "bigint").alias("open_claims"),
        total("approved", "bigint").alias("approved_claims"), total("amount", "double").alias("approved_amount"),
        F.max("created_on").alias("last_claim_on"))
