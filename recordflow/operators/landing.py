"""The landing zone's intake: every landed file is taken in once, according to its kind.

The intake keeps its tables under one folder.  Each run adds one numbered
part to every table, and a part counts only once the run has written the last
of them, so a run that stops midway is repeated whole by the next one and
loads nothing twice.

========== =================================================================
page_rows  rows of the tables in web pages
forecasts  decoded forecast bodies
claims     lines of claim exports, plain and armoured
quarantine files that can't be used, with the reason
landings   every file with the digest of its content
contents   every distinct content with its outcome; written last
========== =================================================================
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from recordflow.functions import payload
from recordflow.operators.payloads import CLAIM_EXPORT_FIELDS, dearmor, export_lines, json_validate
from recordflow.operators.web import html_pages, html_table_rows
from recordflow.sources.versioned import version_path, versions, write_version_at

PAGE, FORECAST, EXPORT, ARMOURED_EXPORT, OTHER = "page", "forecast", "export", "armoured_export", "other"
_KINDS = {".html": PAGE, ".json": FORECAST, ".csv": EXPORT, ".enc": ARMOURED_EXPORT}
_CONTENT = ["path", "digest"]  # what makes two files copies


def file_kind(path: Column) -> Column:
    """What a landed file is, by the end of its name."""
    return F.coalesce(*[F.when(path.endswith(end), F.lit(kind)) for end, kind in _KINDS.items()], F.lit(OTHER))


@F.pandas_udf(BooleanType())
def _has_claim_columns(content: pd.Series) -> pd.Series:
    return pd.Series([set(CLAIM_EXPORT_FIELDS) <= set(next(payload.csv_rows(c), [])) for c in content], dtype="bool")


def checked_exports(files: DataFrame) -> DataFrame:
    """``file_id``, plain ``content`` and ``reason`` of the landed exports; usable ones have no reason."""
    kind = file_kind(F.col("path"))
    ok, raw = dearmor(F.col("content"))
    plain = files.where(kind.isin(EXPORT, ARMOURED_EXPORT)).select(
        "file_id", F.when(kind == EXPORT, F.col("content")).when(ok, raw).alias("content"))
    reason = F.when(F.col("content").isNull(), "bad_armour").when(
        ~F.is_valid_utf8(F.col("content").cast("string")), "not_utf8").when(~_has_claim_columns(F.col("content")), "missing_columns")
    return plain.withColumn("reason", reason)


def read_parts(spark: SparkSession, base: str, parts: list[int]) -> DataFrame:
    return spark.read.parquet(*[version_path(base, n) for n in parts])


def _load(spark: SparkSession, files: DataFrame, target: str, part: int) -> DataFrame:
    """Write part ``part`` of the data tables and return ``file_id``, ``reason`` and ``n_records`` of all ``files``."""
    bodies = json_validate(files)
    exports = checked_exports(files)
    tables = {
        "page_rows": html_table_rows(html_pages(files)).withColumnRenamed("page_id", "file_id"),
        "forecasts": bodies.where("status = 200").select("file_id", "data"),
        "claims": export_lines(exports.where("reason is null").select("file_id", "content")),
        "quarantine": bodies.where("status <> 200").select("file_id", F.lit("bad_json").alias("reason"))
        .unionByName(exports.where("reason is not null").select("file_id", "reason"))
        .unionByName(files.where(file_kind(F.col("path")) == OTHER).select("file_id", F.lit("unknown_kind").alias("reason"))),
    }
    written = {name: spark.read.parquet(write_version_at(spark, df, f"{target}/{name}", part)) for name, df in tables.items()}
    records = written["page_rows"].select("file_id").unionByName(written["forecasts"].select("file_id")).unionByName(
        written["claims"].select("file_id")).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_records"))
    return files.select("file_id").join(written["quarantine"], "file_id", "left").join(records, "file_id", "left").select(
        "file_id", "reason", F.coalesce("n_records", F.lit(0)).alias("n_records"))


def take_in(spark: SparkSession, files: DataFrame, target: str) -> DataFrame:
    """Load the files not seen before and report the ``kind``, ``outcome`` and ``n_records`` of every file so far.

    Files with the same path and content are copies: one of them is loaded,
    and the report names the one that landed first, the others are duplicates.
    Only digests of contents are compared and shuffled, not the contents.
    """
    done = versions(spark, f"{target}/contents")
    part = done[-1] + 1 if done else 1
    new = files.join(read_parts(spark, f"{target}/landings", done).select("file_id"), "file_id", "left_anti") if done else files
    if not done or not new.isEmpty():
        landings = new.select("file_id", "landed_at", "path", F.sha2("content", 256).alias("digest"))
        landed = spark.read.parquet(write_version_at(spark, landings, f"{target}/landings", part))
        first = landed.groupBy(*_CONTENT).agg(F.min(F.struct("landed_at", "file_id")).alias("first")).select(*_CONTENT, "first.file_id")
        if done:
            first = first.join(read_parts(spark, f"{target}/contents", done).select(*_CONTENT), _CONTENT, "left_anti")
        results = _load(spark, new.join(first.select("file_id"), "file_id", "left_semi"), target, part)
        write_version_at(spark, first.join(results, "file_id").select(*_CONTENT, "reason", "n_records"), f"{target}/contents", part)
        done = [*done, part]
    return intake_report(read_parts(spark, f"{target}/landings", done), read_parts(spark, f"{target}/contents", done))


def intake_report(landings: DataFrame, contents: DataFrame) -> DataFrame:
    """One row per landed file: its kind, whether it was loaded, rejected or a duplicate, and the records loaded from it."""
    first = landings.groupBy(*_CONTENT).agg(F.min(F.struct("landed_at", "file_id")).alias("first"))
    chosen = first.join(contents, _CONTENT).select("first.file_id", "reason", "n_records", F.lit(True).alias("chosen"))
    outcome = F.when(F.col("chosen").isNull(), "duplicate").when(F.col("reason").isNotNull(), "rejected").otherwise("loaded")
    return landings.join(chosen, "file_id", "left").select(
        "file_id", file_kind(F.col("path")).alias("kind"), outcome.alias("outcome"), F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"))
