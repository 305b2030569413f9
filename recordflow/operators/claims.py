"""Claims analysis over the claims change feed and the policies table.

The feed holds one row per change of a claim: older versions, exact replays
and late arrivals included.  Row-level operators (``changed_rows``,
``policy_claims_join``) keep every row; "current" operators first reduce the
feed to one row per claim.

Scale notes: one group policy can carry a large share of all claim rows, so
per-policy results are aggregated on the claims side *before* any join (map
side partial aggregation absorbs the hot key), and joins see one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordflow.functions.latest import greatest_per_key

# Canonical claim statuses, matched exactly (case- and space-sensitive).
OPEN = "Under Review"
APPROVED = "Approved"
DECLINED = "Declined"

CLAIM_COLUMNS = [
    "CID", "Status", "CAmt", "EID", "HEID", "UID", "PID", "created_on", "updated_on", "ingested_at",
]
# Tie-break order for the current version of a claim, after updated_on and ingested_at.
VERSION_TIEBREAK = ["Status", "CAmt", "EID", "HEID", "UID", "PID", "created_on"]
# A claim's current row is the greatest in this order (NULL lowest).
CURRENT_ROW_ORDER = ["updated_on", "ingested_at", *VERSION_TIEBREAK]


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons stay in the column's type and push down."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = f"{value.isoformat()} 00:00:00"
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def window_bounds(as_of: dt.date, days: int = 7) -> tuple[dt.datetime, dt.datetime]:
    """Midnight of ``as_of - days`` and midnight of ``as_of + 1``; both ends are inclusive."""
    lo = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    hi = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    return lo, hi


def changed_rows(df: DataFrame, as_of: dt.date, days: int = 7, ts_col: str = "updated_on") -> DataFrame:
    """Rows whose ``ts_col`` lies in the extract window; NULL timestamps are outside.

    The bounds are literals of the column's own type, so the predicate reaches
    the Parquet scan (or the database, for a JDBC source) as a pushed filter.
    """
    lo, hi = window_bounds(as_of, days)
    return df.where(F.col(ts_col).between(ntz_literal(lo), ntz_literal(hi)))


def policy_claims_join(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Inner equi-join on PID: each (policy row, claim row) pair with equal PID.

    A hot policy makes one join key very large; adaptive execution's skew
    join splits that partition at run time (or the policy side is broadcast
    when its measured size is under the broadcast threshold).
    """
    c = claims.select(
        "PID", "CID", "Status", "CAmt",
        F.col("updated_on").alias("claim_updated_on"), F.col("UID").alias("claim_UID"),
    )
    p = policies.select(
        "PID", "plan", F.col("UID").alias("holder_UID"), F.col("updated_on").alias("policy_updated_on"),
    )
    joined = p.join(c, "PID", "inner")
    return joined.select(
        "PID", "CID", "Status", "CAmt", "claim_updated_on", "claim_UID", "plan", "holder_UID", "policy_updated_on",
    )


def _status_counts(df: DataFrame, key: str, names: tuple[str, str, str]) -> DataFrame:
    s = F.col("Status")
    return df.groupBy(key).agg(
        F.count_if(s == OPEN).alias(names[0]),
        F.count_if(s == APPROVED).alias(names[1]),
        F.count_if(s == DECLINED).alias(names[2]),
    )


def claim_status_counts(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Per PID in both tables: open, approved and declined claim rows of the inner join.

    Equivalent to counting over ``policies JOIN claims``: every claim row
    counts, and a policy present k times multiplies its counts by k.  The
    claims side is counted per PID first and the policy side reduced to its
    multiplicity, so the join is between two one-row-per-PID inputs.
    """
    per_pid = _status_counts(
        claims.where(F.col("PID").isNotNull()), "PID", ("OpenClaims", "ApprovedClaims", "DeclinedClaims")
    )
    mult = policies.where(F.col("PID").isNotNull()).groupBy("PID").agg(F.count(F.lit(1)).alias("_k"))
    j = per_pid.join(mult, "PID", "inner")
    return j.select(
        "PID",
        (F.col("OpenClaims") * F.col("_k")).alias("OpenClaims"),
        (F.col("ApprovedClaims") * F.col("_k")).alias("ApprovedClaims"),
        (F.col("DeclinedClaims") * F.col("_k")).alias("DeclinedClaims"),
    )


def current_claims(claims: DataFrame) -> DataFrame:
    """One row per CID: its current version.

    Greatest updated_on (NULL lowest), then greatest ingested_at, then the
    greatest row in Status, CAmt, EID, HEID, UID, PID, created_on.  A late
    older version never wins, and replays or any split of the feed give the
    same result.
    """
    return greatest_per_key(claims, ["CID"], CURRENT_ROW_ORDER)


def current_claim_status_counts(policies: DataFrame, claims: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Per PID present in policies: current claims counted once, under their current status."""
    cur = current if current is not None else current_claims(claims)
    counts = _status_counts(
        cur.where(F.col("PID").isNotNull()), "PID", ("OpenClaims", "ApprovedClaims", "DeclinedClaims")
    )
    known = policies.select("PID").where(F.col("PID").isNotNull())
    return counts.join(known, "PID", "left_semi")


def claim_status_history(claims: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Versions of each claim with validity intervals (a type-2 history table).

    A version is a distinct row ignoring ingested_at; its arrival is the
    latest ingested_at of its copies.  Per (CID, updated_on) the latest
    arrival wins, then the greatest row.  Windows are partitioned by CID,
    whose groups hold only a claim's few versions.

    Every step groups by CID plus other columns, so the feed is hash
    partitioned by CID once and the version aggregation, the pick per
    (CID, updated_on) and the window all run within that partitioning: one
    shuffle instead of three.  A claim has at most a few rows, so nothing
    is lost by skipping map-side combining.  ``keep_arrival`` adds the
    version's arrival as ``arrived``, by which later rows can be told newer.
    """
    attrs = [c for c in CLAIM_COLUMNS if c != "ingested_at"]
    versions = (
        claims.where(F.col("updated_on").isNotNull())
        .repartition("CID")
        .groupBy(*attrs)
        .agg(F.max("ingested_at").alias("_arrival"))
    )
    kept = greatest_per_key(versions, ["CID", "updated_on"], ["_arrival", *VERSION_TIEBREAK])
    w = Window.partitionBy("CID").orderBy("updated_on")
    nxt = F.lead("updated_on").over(w)
    return kept.select(
        "CID",
        F.row_number().over(w).cast("int").alias("version"),
        "Status", "CAmt", "EID", "HEID", "UID", "PID", "created_on",
        F.col("updated_on").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        *[F.col("_arrival").alias("arrived")] * keep_arrival,
    )


def late_claim_changes(claims: DataFrame) -> DataFrame:
    """Changes that arrived after a newer version of the same claim had arrived.

    A range window per claim, ordered by arrival time in microseconds and
    ending just before the current row's arrival, gives the newest version
    already seen when each row landed (rows arriving at the same instant do
    not see each other).  Everything after the window, including the final
    de-duplication, reuses its partitioning by claim, so the job shuffles
    once.
    """
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    rows = claims.where(F.col("updated_on").isNotNull()).select(
        "CID", "updated_on", "ingested_at", F.timestamp_diff("MICROSECOND", epoch, F.col("ingested_at")).alias("_t")
    )
    earlier = Window.partitionBy("CID").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("newer_updated_on", F.max("updated_on").over(earlier))
    return (
        seen.where(F.col("newer_updated_on") > F.col("updated_on"))
        .select("CID", "updated_on", "ingested_at", "newer_updated_on")
        .dropDuplicates()
    )


def claim_decision_times(claims: DataFrame) -> DataFrame:
    """First decision (Approved or Declined) of each claim and hours from creation."""
    decisions = claims.where(
        F.col("updated_on").isNotNull() & F.col("Status").isin(APPROVED, DECLINED)
    ).select("CID", "Status", "updated_on", "created_on")
    first = greatest_per_key(decisions, ["CID"], ["updated_on", "Status", "created_on"], smallest=True)
    micros = F.timestamp_diff("MICROSECOND", F.col("created_on"), F.col("updated_on"))
    return first.select(
        "CID",
        F.col("Status").alias("decision"),
        F.col("updated_on").alias("decided_on"),
        (micros.cast("double") / F.lit(3_600_000_000.0)).alias("hours_to_decision"),
    )


def hospital_claim_totals(claims: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Per hospital: current claims, approved claims and the approved amount."""
    cur = current if current is not None else current_claims(claims)
    approved = F.col("Status") == APPROVED
    return cur.groupBy("HEID").agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.count_if(approved).alias("n_approved"),
        F.coalesce(F.sum(F.when(approved, F.col("CAmt"))), F.lit(0.0)).alias("approved_amount"),
    )


def admin_workload(admins: DataFrame, claims: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Per admin: current claims by status; admins without claims get zeros."""
    cur = current if current is not None else current_claims(claims)
    counts = _status_counts(cur.where(F.col("EID").isNotNull()), "EID", ("n_open", "n_approved", "n_declined"))
    j = admins.select("EID", "Name", "role").join(counts, "EID", "left")
    return j.select(
        "EID", "Name", "role",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_open", "n_approved", "n_declined")],
    )


def weekly_claim_activity(claims: DataFrame) -> DataFrame:
    """Changes and changed amounts per Monday-started week and raw status."""
    rows = claims.where(F.col("updated_on").isNotNull())
    week = F.date_trunc("week", F.col("updated_on")).cast("date").alias("week_start")
    return rows.groupBy(week, F.col("Status")).agg(
        F.count(F.lit(1)).alias("n_changes"), F.sum("CAmt").alias("amount")
    )


def distinct_claimants_per_policy(claims: DataFrame) -> DataFrame:
    """Distinct customers claiming on each policy.

    Counted exactly in two partially aggregated steps: distinct (PID, UID)
    pairs shuffle by the pair, so a hot policy is spread over many tasks,
    then pairs are counted per PID.  The exact count meets any error bound
    a sketch would be held to, at the cost of one extra shuffle of pairs.
    """
    pairs = claims.where(F.col("PID").isNotNull()).select("PID", "UID").distinct()
    return pairs.groupBy("PID").agg(F.count("UID").alias("n_claimants"))


def claim_amount_quantiles(claims: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per canonical status.

    ``percentile_approx`` keeps a mergeable sketch per group; its rank error
    is at most 1/accuracy of the group size.
    """
    rows = claims.where(F.col("CAmt").isNotNull() & F.col("Status").isin(OPEN, APPROVED, DECLINED))
    q = F.percentile_approx("CAmt", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("Status").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return agg.select(
        "Status", "n_rows",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def clean_status(col: Column) -> Column:
    """Canonical status, ignoring case and surrounding white space; NULL when none matches.

    One map lookup on the trimmed, lower-cased text, so the text is
    normalised once per row.
    """
    trimmed = F.lower(F.regexp_replace(col, r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    canon = F.create_map(*[x for s in (OPEN, APPROVED, DECLINED) for x in (F.lit(s.lower()), F.lit(s))])
    return F.try_element_at(canon, trimmed)


def claims_feed_quarantine(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Every feed row with its cleaned status, failure reasons and a validity flag."""
    known = policies.select("PID").where(F.col("PID").isNotNull()).distinct().withColumn("_known", F.lit(True))
    j = claims.join(known, "PID", "left").withColumn("status_clean", clean_status(F.col("Status")))
    status_clean = F.col("status_clean")
    reasons = F.array_compact(
        F.array(
            F.when(status_clean.isNull(), F.lit("bad_status")),
            F.when(F.col("CAmt").isNull() | (F.col("CAmt") < 0), F.lit("bad_amount")),
            F.when(F.col("_known").isNull(), F.lit("no_policy")),
            F.when(F.col("updated_on").isNull(), F.lit("no_update_time")),
        )
    )
    out = j.select(*CLAIM_COLUMNS, status_clean.alias("status_clean"), reasons.alias("reasons"))
    return out.withColumn("is_valid", F.size("reasons") == 0)


def validity_counts(annotated: DataFrame) -> DataFrame:
    """One row: how many feed rows are valid and how many are quarantined."""
    return annotated.agg(F.count_if("is_valid").alias("valid_rows"), F.count_if(~F.col("is_valid")).alias("quarantined_rows"))


def claims_policy_key_check(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Non-NULL claim PIDs with no policy, with the number of claim rows carrying each."""
    refs = claims.where(F.col("PID").isNotNull()).groupBy("PID").agg(F.count(F.lit(1)).alias("n_rows"))
    return refs.join(policies.select("PID"), "PID", "left_anti")


def numeric_uid(col: Column) -> Column:
    """The 64-bit integer of a UID text made only of ASCII digits after trimming white space."""
    t = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def claim_customer_key_check(claims: DataFrame, customers: DataFrame) -> DataFrame:
    """Claim UIDs matching no customer record, with row and distinct-claim counts."""
    per_pair = claims.groupBy("UID", "CID").agg(F.count(F.lit(1)).alias("_n"))
    per_uid = per_pair.groupBy("UID").agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_claims"))
    known = customers.select(numeric_uid(F.col("UID")).alias("UID")).where(F.col("UID").isNotNull())
    return per_uid.join(known, "UID", "left_anti").select(
        "UID", F.col("n_rows").cast("bigint").alias("n_rows"), "n_claims"
    )


def quarantine_reason_counts(annotated: DataFrame) -> DataFrame:
    """Rows per failure reason of a quarantine run (``valid`` for rows that passed).

    A row failing several checks counts under each of its reasons.  The
    count is partially aggregated, so the result costs one small shuffle.
    """
    reasons = F.when(F.size("reasons") == 0, F.array(F.lit("valid"))).otherwise(F.col("reasons"))
    return annotated.select(F.explode(reasons).alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def normalised_plan(col: Column) -> Column:
    """Plan name folded to lower case without surrounding spaces."""
    return F.lower(F.trim(col))


def policy_plan_premiums(policies: DataFrame) -> DataFrame:
    """Per normalised plan: policies, premium and coverage totals over each policy's latest row.

    Policy extracts repeat policies; the latest row per PID (greatest
    updated_on, NULL lowest, then the greatest row) stands for the policy.
    """
    latest = greatest_per_key(
        policies, ["PID"], ["updated_on", "UID", "plan", "premium", "coverage", "start_date", "end_date"]
    )
    return latest.groupBy(normalised_plan(F.col("plan")).alias("plan")).agg(
        F.count(F.lit(1)).alias("n_policies"),
        F.sum("premium").alias("total_premium"),
        F.avg("premium").alias("avg_premium"),
        F.sum("coverage").alias("total_coverage"),
        F.count_if(F.col("coverage").isNull()).alias("n_without_coverage"),
    )


def first_decisions(claims: DataFrame) -> DataFrame:
    """Each claim's first decision row: smallest updated_on among Approved and Declined rows, then the smallest row."""
    decisions = claims.where(F.col("updated_on").isNotNull() & F.col("Status").isin(APPROVED, DECLINED))
    return greatest_per_key(
        decisions.select("CID", "Status", "updated_on", "created_on", "CAmt", "EID", "HEID", "UID", "PID", "ingested_at"),
        ["CID"], ["updated_on", "Status", "created_on", "CAmt", "EID", "HEID", "UID", "PID", "ingested_at"],
        smallest=True,
    )


def hospital_weekly_approvals(claims: DataFrame) -> DataFrame:
    """Per hospital and week of first decision: claims first decided as approved and their amount.

    Each claim counts once, under its first decision (smallest updated_on
    among Approved and Declined rows, then the smallest row); weeks start
    on Monday.  Both steps are partially aggregated group-bys, so a busy
    hospital costs one partial row per task.
    """
    approved = first_decisions(claims).where(F.col("Status") == APPROVED)
    return approved.groupBy("HEID", F.date_trunc("week", "updated_on").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_approved"), F.sum("CAmt").alias("approved_amount")
    )


def admin_decision_latency(claims: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per claims admin: claims first decided by them and the approximate median hours to that decision.

    The admin is the one on the first decision row.  ``percentile_approx``
    keeps a mergeable sketch per admin (rank error at most 1/accuracy of
    the group), so an admin handling a large share of claims never gathers
    their values in one place; the mean is exact.
    """
    first = first_decisions(claims)
    hours = F.timestamp_diff("MICROSECOND", F.col("created_on"), F.col("updated_on")).cast("double") / F.lit(3_600_000_000.0)
    return first.groupBy("EID").agg(
        F.count(F.lit(1)).alias("n_decided"),
        F.percentile_approx(hours, 0.5, accuracy).alias("median_hours"),
        F.avg(hours).alias("mean_hours"),
    )


def plan_loss_ratio(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Per normalised plan: premiums of the policies' latest rows against approved amounts of current claims.

    Approved amounts are summed per PID first (partially aggregated), so a
    group policy with a large share of claims is one row when it meets the
    policies, and the join is between two one-row-per-PID tables.  The
    ratio is NULL when the plan's premiums sum to zero.
    """
    latest = greatest_per_key(
        policies, ["PID"], ["updated_on", "UID", "plan", "premium", "coverage", "start_date", "end_date"]
    ).select("PID", normalised_plan(F.col("plan")).alias("plan"), "premium")
    approved = (
        current_claims(claims).where((F.col("Status") == APPROVED) & F.col("PID").isNotNull())
        .groupBy("PID").agg(F.sum("CAmt").alias("_approved"))
    )
    per_plan = latest.join(approved, "PID", "left").groupBy("plan").agg(
        F.count(F.lit(1)).alias("n_policies"),
        F.sum("premium").alias("total_premium"),
        F.coalesce(F.sum("_approved"), F.lit(0.0)).alias("approved_amount"),
    )
    ratio = F.when(F.col("total_premium") != 0, F.col("approved_amount") / F.col("total_premium"))
    return per_plan.withColumn("loss_ratio", ratio)


def reopened_claims(claims: DataFrame) -> DataFrame:
    """Claims whose last version is under review after an earlier decision, with the decision they left.

    ``decided_on`` is the time of the latest decided version, ``reopened_on``
    that of the first version under review after it.  Versions come from the
    status history, whose partitioning by claim the aggregation reuses.
    """
    versions = claim_status_history(claims)
    by_claim = Window.partitionBy("CID").orderBy("version")
    decided = F.col("Status").isin(APPROVED, DECLINED)
    last = F.last(F.when(decided, F.struct("version", "Status", "valid_from")), ignorenulls=True)
    seen = versions.withColumn("_left", last.over(by_claim.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Versions under review since the latest decision so far; the first of them reopened the claim.
    since = Window.partitionBy("CID", "_left.version").orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reopened = F.min(F.when(F.col("Status") == OPEN, F.col("valid_from"))).over(since)
    return seen.withColumn("_reopened", reopened).where(
        F.col("is_current") & (F.col("Status") == OPEN) & F.col("_left").isNotNull()
    ).select("CID", "PID", F.col("_left.Status").alias("left_decision"), F.col("_left.valid_from").alias("decided_on"),
             F.col("_reopened").alias("reopened_on"))


def weekly_claim_backlog(claims: DataFrame) -> DataFrame:
    """Open, approved and declined claims as they stood at the end of each week with a new version.

    A version of a claim enters the count in the week it takes effect and leaves in
    the week its successor does.  These changes are summed per week first, so
    only one row a week takes part in the running sum.  Amounts are summed as
    decimals with six places, so nothing is left over once all open claims are gone.
    """
    versions = claim_status_history(claims).select("Status", "CAmt", "valid_from", "valid_to")

    def week(ts: Column) -> Column:
        return F.date_trunc("week", ts).cast("date").alias("week_start")

    moves = F.array(F.struct(week(F.col("valid_from")), F.lit(1).alias("n")), F.struct(week(F.col("valid_to")), F.lit(-1).alias("n")))
    changes = versions.select("Status", F.col("CAmt").try_cast("decimal(28,6)").alias("CAmt"), F.inline(moves)).where("week_start is not null")

    def change(value: Column, status: str) -> Column:
        return F.sum(F.when(F.col("Status") == status, value * F.col("n")))

    per_week = changes.groupBy("week_start").agg(
        change(F.lit(1), OPEN).alias("open_claims"), change(F.lit(1), APPROVED).alias("approved_claims"),
        change(F.lit(1), DECLINED).alias("declined_claims"), change(F.col("CAmt"), OPEN).alias("open_amount"))
    so_far = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_week.select(
        "week_start",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in ("open_claims", "approved_claims", "declined_claims")],
        F.coalesce(F.sum("open_amount").over(so_far).cast("double"), F.lit(0.0)).alias("open_amount"))


def claims_outside_cover(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Current claims made before their policy started, after it ended, or above its coverage, with all ``reasons``.

    The end date itself is covered, and a policy without one never ends.  Each
    policy counts by its latest row, so the join has one row per policy on that side.
    """
    cover = greatest_per_key(
        policies.where(F.col("PID").isNotNull()).select("PID", "start_date", "end_date", "coverage", "updated_on"),
        ["PID"], ["updated_on", "start_date", "end_date", "coverage"]).drop("updated_on")
    made = F.col("created_on").cast("date")
    reasons = F.array_compact(F.array(
        F.when(made < F.col("start_date"), F.lit("before_start")),
        F.when(made > F.col("end_date"), F.lit("after_end")),
        F.when(F.col("CAmt") > F.col("coverage"), F.lit("over_coverage"))))
    return current_claims(claims).join(cover, "PID").withColumn("reasons", reasons).where(F.size("reasons") > 0).select(
        "CID", "PID", "Status", "CAmt", "created_on", "start_date", "end_date", "coverage", "reasons")


def latest_policies(policies: DataFrame) -> DataFrame:
    """One row per PID: the latest, then the greatest in start and end date, coverage, premium and holder."""
    return greatest_per_key(
        policies.where(F.col("PID").isNotNull()), ["PID"], ["updated_on", "start_date", "end_date", "coverage", "premium", "UID"])
