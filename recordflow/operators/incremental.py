"""The weekly incremental extract of the insurance tables.

Each table's rows changed in the window are written once as Parquet (the
filter runs once, pushed into the scan), then the CSV copy is written from
that Parquet output, so the source is read a single time.  Row counts come
from the written Parquet files; no table rows reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators.claims import CLAIM_COLUMNS, CURRENT_ROW_ORDER, changed_rows
from recordflow.sources.files import csv_export, parquet_export

# Extracted tables, in the order the job exports them.
EXTRACT_TABLES = ["Customers", "Admins", "Policies", "Claims"]

# Claim rows that one task compares, about; it holds them in memory.
TASK_ROWS = 250_000


def extract_name(table_name: str, as_of: dt.date, days: int = 7) -> str:
    """``updated_<table> <as_of - days> to <as_of>`` with ISO dates."""
    return f"updated_{table_name} {(as_of - dt.timedelta(days=days)).isoformat()} to {as_of.isoformat()}"


def incremental_extract(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    out_dir: str,
    as_of: dt.date,
    days: int = 7,
    ts_col: str = "updated_on",
) -> DataFrame:
    """Export each table's window rows to ``<name>.parquet`` and ``<name>.csv`` under ``out_dir``.

    Re-running with the same ``as_of`` replaces the same outputs.  Returns
    ``(table_name, file_name, n_rows)``, one row per table, counted from the
    written files.
    """
    counts = []
    for table_name, df in tables.items():
        name = extract_name(table_name, as_of, days)
        base = f"{out_dir.rstrip('/')}/{name}"
        parquet_export(changed_rows(df, as_of, days, ts_col), f"{base}.parquet")
        written = spark.read.parquet(f"{base}.parquet")
        csv_export(written, f"{base}.csv")
        counts.append(
            written.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(table_name).alias("table_name"), F.lit(name).alias("file_name"), "n_rows"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def missed_changes(claims: DataFrame, as_of: dt.date) -> DataFrame:
    """Claim changes that no weekly extract delivers, because they arrived after the last run covering them.

    The runs are those of ``as_of`` and of every date whole weeks away, each at
    the midnight ending its date and covering the eight days before.  A change
    is a distinct row apart from its arrival; ``arrived_at`` is its first one,
    and ``last_run`` the last date whose extract covers it (NULL without an
    update time).  ``is_current`` marks changes that are the claim's current
    state, so that the extracts alone leave the claim outdated.

    Rows are shuffled once, by claim: changes and current state are both found
    within that partitioning.  It has more parts the more rows there are, so
    that a task's memory does not grow with the table.
    """
    attrs = [c for c in CLAIM_COLUMNS if c != "ingested_at"]
    parts = -(-claims.count() // TASK_ROWS) or 1
    changes = claims.repartition(parts, "CID").groupBy(*attrs).agg(
        F.min("ingested_at").alias("arrived_at"), F.max("ingested_at").alias("ingested_at"))
    row = F.struct(*CURRENT_ROW_ORDER)
    # Runs happen at midnight, so the last one within eight days of the update is found from dates alone.
    latest = F.date_add(F.col("updated_on").cast("date"), 8)
    run_day = F.date_sub(latest, F.pmod(F.datediff(latest, F.lit(as_of + dt.timedelta(days=1))), F.lit(7)))
    return changes.select(
        *attrs, "arrived_at", F.date_sub(run_day, 1).alias("last_run"),
        (row == F.max(row).over(Window.partitionBy("CID"))).alias("is_current"),
    ).where(F.col("last_run").isNull() | (F.col("arrived_at") > F.date_add("last_run", 1).cast("timestamp_ntz")))
