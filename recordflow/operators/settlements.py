"""Claim settlement ratios per insurer, from tables scraped off web pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.payloads import landed_file_dedup
from recordflow.operators.web import html_pages, html_table_rows

HEADER_ROW, FIRST_RECORD = 1, 3  # a title stands above the header, and a second header line below it


def _unmarked(cell: Column) -> Column:
    """A cell without the asterisk of a footnote."""
    return F.regexp_replace(cell, r"\*\z", "")


def _number(cell: Column) -> Column:
    digits = F.replace(_unmarked(cell), F.lit(","), F.lit(""))
    return F.when(digits.rlike(r"\A[0-9]{1,15}\z"), digits.cast("bigint"))


def settlement_records(landed_files: DataFrame) -> DataFrame:
    """Every record of every settlement table, with ``counts`` false where it can't be used.

    A page landed twice is read once.  A settlement table has a header whose
    first cell ends in "Insurer".  Rows of one table are looked at together, which
    a page's length bounds.
    """
    first = landed_file_dedup(landed_files.where(F.col("path").endswith(".html"))).select("file_id")
    rows = html_table_rows(html_pages(landed_files.join(first, "file_id", "left_semi")))
    heading = F.max(F.when(F.col("row_idx") == HEADER_ROW, F.lower(F.col("cells")[0]).endswith("insurer")))
    records = rows.withColumn("_settles", heading.over(Window.partitionBy("page_id", "table_idx"))).where(
        F.col("_settles") & (F.col("row_idx") >= FIRST_RECORD))
    named = records.select(
        "page_id", "table_idx", "row_idx", "cells", _unmarked(F.get("cells", F.lit(0))).alias("insurer"),
        *[_number(F.get("cells", F.lit(i))).alias(c) for c, i in (("total", 1), ("paid", 2), ("repudiated", 4))])
    usable = (F.size("cells") == 6) & (F.length("insurer") > 0) & F.col("total").isNotNull() & F.col("paid").isNotNull() & F.col("repudiated").isNotNull()
    return named.withColumn("counts", F.coalesce(usable, F.lit(False)))


def insurer_settlement_ratios(records: DataFrame) -> DataFrame:
    """Claims in all, paid and repudiated per insurer, and the percentage paid (NULL without claims)."""
    sums = records.where("counts").groupBy("insurer").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("total").alias("total_claims"), F.sum("paid").alias("paid_claims"),
        F.sum("repudiated").alias("repudiated_claims"))
    return sums.withColumn("paid_pct", F.try_divide(F.lit(100.0) * F.col("paid_claims"), F.col("total_claims")))
