"""Text and log jobs over the ``documents``, ``host_snapshots`` and ``host_logs`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators import text as ops
from recordflow.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.numbered_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def numbered_lines(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return ops.numbered_lines(docs, limit=limit)


def matching_line_fields(spark: SparkSession, data_dir: str, literal: str = "Swap") -> DataFrame:
    """The swap lines of each memory listing, split into name, amount and unit."""
    snaps = read_table(spark, data_dir, "host_snapshots").select("host", "collected_at", "meminfo")
    return ops.matching_line_fields(snaps, ["host", "collected_at"], "meminfo", literal)


def text_substitute(spark: SparkSession, data_dir: str, literal: str = "eau", repl: str = "o",
                    occurrence: int = 2) -> DataFrame:
    return ops.text_substitute(_lines(spark, data_dir), literal, repl, occurrence)


def substituted_lines(spark: SparkSession, data_dir: str, literal: str = "le", repl: str = "LE") -> DataFrame:
    return ops.substituted_lines(_lines(spark, data_dir), literal, repl, ignore_case=True)


def log_filter_format(spark: SparkSession, data_dir: str, verbose: bool = False) -> DataFrame:
    return ops.log_filter_format(read_table(spark, data_dir, "host_logs"), verbose)
