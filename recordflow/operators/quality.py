"""Column validators for the customer extract, and the issue log they feed.

A validator takes a column name and returns rules: ``(column, rule, failed)``
where ``failed`` is a boolean Column that is true when the check fails.  All
rules of a table are evaluated in one projection (``dq_violations``), on the
JVM with no Python stage, and every row is checked.  Cells are judged as
text, one by one; "is a string" means not NULL.  The issue log carries only
the row id, the UID, the column and the rule, never other cell values (one
of them is a password).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    column: str
    rule: str
    failed: Column


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _as_long(c: Column) -> Column:
    """The 64-bit integer of an optionally signed digit string, surrounding blanks ignored; else NULL."""
    t = _trimmed(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def dq_uid(column: str = "UID", digits: int = 16) -> list[Rule]:
    """UID is an integer, and that integer written in decimal has exactly ``digits`` characters."""
    c = F.col(column)
    n = _as_long(c)
    return [
        Rule(column, "not_integer", n.isNull()),
        Rule(column, "not_16_digits", n.isNull() | (F.length(n.cast("string")) != digits)),
    ]


def dq_name(column: str = "Name") -> list[Rule]:
    """Name is present and made of one or more Unicode letters only."""
    c = F.col(column)
    return [
        Rule(column, "not_string", c.isNull()),
        Rule(column, "not_alphabetic", c.isNotNull() & ~c.rlike(r"\A\p{L}+\z")),
    ]


def dq_email(column: str = "Email") -> list[Rule]:
    """Email is present and begins like ``x@y.z``; the end is not anchored."""
    c = F.col(column)
    return [
        Rule(column, "not_string", c.isNull()),
        Rule(column, "invalid_email", c.isNotNull() & ~c.rlike(r"\A[^@]+@[^@]+\.[^@]+")),
    ]


def dq_password(column: str = "Password") -> list[Rule]:
    """Password is present and not empty (white space alone is not empty)."""
    c = F.col(column)
    return [
        Rule(column, "not_string", c.isNull()),
        Rule(column, "empty", c.isNotNull() & (F.length(c) == 0)),
    ]


def dq_health_condition(column: str = "HealthCondition", lo: int = 0, hi: int = 10) -> list[Rule]:
    """HealthCondition is an integer; any decimal number it holds lies in ``lo..hi``."""
    c = F.col(column)
    t = _trimmed(c)
    number = F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))
    return [
        Rule(column, "not_integer", _as_long(c).isNull()),
        Rule(column, "out_of_range", number.isNotNull() & ((number < lo) | (number > hi))),
    ]


def dq_dob(column: str = "DOB") -> list[Rule]:
    """DOB is present and a real ``yyyy-M-d`` date of years 0001 to 9999, nothing around it."""
    c = F.col(column)
    shaped = c.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    d = F.try_to_date(c, "yyyy-M-d")
    ok = shaped & d.isNotNull() & (F.year(d) >= 1)
    return [
        Rule(column, "not_string", c.isNull()),
        Rule(column, "invalid_date", c.isNotNull() & ~F.coalesce(ok, F.lit(False))),
    ]


def dq_pids(column: str = "PIDs") -> list[Rule]:
    """PIDs text opens with ``[`` and closes with ``]``; the contents are not parsed."""
    c = F.col(column)
    ok = (F.length(c) >= 2) & c.startswith("[") & c.endswith("]")
    return [Rule(column, "not_array", ~F.coalesce(ok, F.lit(False)))]


def customer_rules() -> list[Rule]:
    """The thirteen checks of the customer extract, in column order."""
    return [
        *dq_uid(), *dq_name(), *dq_email(), *dq_password(), *dq_health_condition(), *dq_dob(), *dq_pids(),
    ]


def failures(df: DataFrame, rules: Iterable[Rule]) -> Column:
    """Array of ``(column, rule)`` structs for the checks a row fails; rules on absent columns are skipped."""
    present = set(df.columns)
    items = [
        F.when(r.failed, F.struct(F.lit(r.column).alias("column"), F.lit(r.rule).alias("rule")))
        for r in rules if r.column in present
    ]
    if not items:
        return F.array().cast("array<struct<column:string,rule:string>>")
    return F.array_compact(F.array(*items))


def dq_violations(
    df: DataFrame, rules: Sequence[Rule] | None = None, key: Sequence[str] = ("rec_id", "UID")
) -> DataFrame:
    """One row per failed check: the key columns, then ``column`` and ``rule``."""
    rules = customer_rules() if rules is None else rules
    checked = df.select(*key, failures(df, rules).alias("_f"))
    return checked.select(*key, F.inline("_f"))


def dq_verdict(violations: DataFrame) -> DataFrame:
    """``(n_issues, is_good)``: good exactly when there are no violations."""
    return violations.agg(F.count(F.lit(1)).alias("n_issues")).select(
        "n_issues", (F.col("n_issues") == 0).alias("is_good")
    )


def quality_summary(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """``(n_rows, n_issues, is_good)`` over ``df`` in one aggregation."""
    rules = customer_rules() if rules is None else rules
    agg = df.select(F.size(failures(df, rules)).alias("_n")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_issues")
    )
    return agg.select("n_rows", "n_issues", (F.col("n_issues") == 0).alias("is_good"))
