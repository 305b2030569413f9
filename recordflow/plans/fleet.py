"""Fleet health jobs over a data folder holding the four telemetry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators import fleet as ops
from recordflow.operators import outages
from recordflow.session import job_dir, ship_package
from recordflow.sources.outputs import replace_output
from recordflow.sources.tables import read_table
from recordflow.sources.versioned import write_version


def _fs(spark, d):
    return read_table(spark, d, "filesystems")


def _procs(spark, d):
    return read_table(spark, d, "processes")


def _snaps(spark, d):
    return read_table(spark, d, "host_snapshots")


def _logs(spark, d):
    return read_table(spark, d, "host_logs")


def mounted_filesystems(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mounted_filesystems(_fs(spark, data_dir))


def readonly_filesystems(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.readonly_filesystems(_fs(spark, data_dir))


def filesystem_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.filesystem_usage(_fs(spark, data_dir))


def disk_usage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.disk_usage_status(_fs(spark, data_dir))


def inode_usage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.inode_usage_status(_fs(spark, data_dir))


def zombie_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.zombie_processes(_procs(spark, data_dir))


def top_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_processes(_procs(spark, data_dir))


def recent_host_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.recent_host_events(_logs(spark, data_dir))


def swap_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.swap_usage(_snaps(spark, data_dir))


def cpu_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cpu_summary(_snaps(spark, data_dir))


def uptime_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.uptime_and_load(_snaps(spark, data_dir))


def host_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.host_inventory(_snaps(spark, data_dir))


def fleet_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-host report and write it as the report table."""
    report = ops.fleet_health_report(_fs(spark, data_dir), _procs(spark, data_dir), _snaps(spark, data_dir), _logs(spark, data_dir))
    out = job_dir(spark, "fleet_health_report", data_dir)
    replace_output(report, out)
    return spark.read.parquet(out)


def host_kernel_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.host_kernel_changes(_snaps(spark, data_dir))


def disk_usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.disk_usage_trend(_fs(spark, data_dir))


def disk_full_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.disk_full_forecast(_fs(spark, data_dir))


def process_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return ops.process_ancestry(_procs(spark, data_dir))


def host_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.host_error_bursts(_logs(spark, data_dir))


def stale_hosts(spark: SparkSession, data_dir: str, max_age_hours: float = 24.0) -> DataFrame:
    return ops.stale_hosts(_snaps(spark, data_dir), max_age_hours)


def filesystem_growth_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.filesystem_growth_outliers(_fs(spark, data_dir))


def uptime_reboot_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return outages.uptime_reboot_mismatch(_snaps(spark, data_dir), _logs(spark, data_dir))


def host_outage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report of all reboots and write it as a new version of the report table."""
    report = outages.host_outage_report(_logs(spark, data_dir), _snaps(spark, data_dir))
    return spark.read.parquet(write_version(spark, report, job_dir(spark, "host_outage_report", data_dir)))


def fleet_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return outages.fleet_availability(_logs(spark, data_dir))
