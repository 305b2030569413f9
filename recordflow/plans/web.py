"""Web extraction jobs over the ``landed_files`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import settlements
from recordflow.operators import web as ops
from recordflow.session import job_dir, ship_package
from recordflow.sources.files import csv_export
from recordflow.sources.outputs import replace_output
from recordflow.sources.tables import read_table
from recordflow.sources.versioned import write_version


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return ops.html_pages(read_table(spark, data_dir, "landed_files"))


def page_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.landed_pages(read_table(spark, data_dir, "landed_files"), "*.html")


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.html_table_rows(_pages(spark, data_dir))


def html_table_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.html_table_records(_pages(spark, data_dir), 1)


def ragged_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ragged_to_columns(html_table_rows(spark, data_dir), 7)


def collapse_title_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.collapse_title_row(html_table_rows(spark, data_dir))


def merge_header_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.merge_header_cells(html_table_rows(spark, data_dir), 1, (2, 3))


def settlement_grid_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack, repair and export each page's table rows as a positional CSV grid.

    The CSV has a header of column numbers 0 to 6 and no index column; it
    replaces any earlier export.  The returned grid is read back from the
    Parquet copy written alongside it.
    """
    out = job_dir(spark, "settlement_grid", data_dir)
    grid = ops.settlement_grid(html_table_rows(spark, data_dir))
    replace_output(grid, f"{out}/grid.parquet")
    back = spark.read.parquet(f"{out}/grid.parquet")
    csv_export(back.orderBy("page_id", "row_no").select(*[F.col(f"c{i}").alias(str(i)) for i in range(7)]), f"{out}/grid.csv")
    return back


def company_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export well-formed company records as CSV and quarantine rows whose width differs."""
    out = job_dir(spark, "company_table", data_dir)
    records = ops.html_table_records(_pages(spark, data_dir), 1)
    replace_output(records, f"{out}/records.parquet")
    back = spark.read.parquet(f"{out}/records.parquet")
    companies = ops.company_records(back)
    csv_export(companies, f"{out}/companies.csv")
    replace_output(back.where(~F.col("width_ok")), f"{out}/quarantine.parquet")
    return companies


def html_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.html_title(_pages(spark, data_dir))


def html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.html_text(_pages(spark, data_dir))


def html_find_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.html_find_first(_pages(spark, data_dir), "th", None)


def html_find_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.html_find_all(_pages(spark, data_dir), "table", "wide")


def insurer_settlement_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write paid and repudiated claims per insurer over all scraped settlement tables.

    Records that can't be used are kept beside them, with their page, table and row.
    """
    ship_package(spark)
    out = job_dir(spark, "insurer_settlements", data_dir)
    records = spark.read.parquet(write_version(spark, settlements.settlement_records(read_table(spark, data_dir, "landed_files")), f"{out}/records"))
    write_version(spark, records.where(~F.col("counts")).select("page_id", "table_idx", "row_idx", "cells"), f"{out}/quarantine")
    return spark.read.parquet(write_version(spark, settlements.insurer_settlement_ratios(records), f"{out}/ratios"))
