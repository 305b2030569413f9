"""Payload jobs over the ``landed_files`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators import landing
from recordflow.operators import payloads as ops
from recordflow.session import job_dir, ship_package
from recordflow.sources.tables import read_table, stream_source


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def armor_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.armor_encode(_files(spark, data_dir))


def armor_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.armor_decode(_files(spark, data_dir))


def json_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return ops.json_validate(_files(spark, data_dir))


def forecast_at_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return ops.forecast_at_hour(_files(spark, data_dir))


def landed_file_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.landed_file_dedup(_files(spark, data_dir))


def export_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return ops.export_csv_scan(_files(spark, data_dir))


def landed_exports_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly landed claim exports, plain and armoured, into the table of claims received.

    Files that land later are added by the next call.  A replaced table of files starts a table of its own.
    """
    ship_package(spark)
    return ops.load_exports(spark, _files(spark, data_dir), job_dir(spark, "landed_exports", stream_source(spark, data_dir, "landed_files")))


def landing_zone_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the files landed since the last run and report what became of every file so far."""
    ship_package(spark)
    return landing.take_in(spark, _files(spark, data_dir), job_dir(spark, "landing_zone", stream_source(spark, data_dir, "landed_files")))
