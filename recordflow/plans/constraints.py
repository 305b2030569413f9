"""Key-constraint jobs over the ``users``, ``photos`` and ``comments`` tables of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import constraints as ops
from recordflow.session import job_dir
from recordflow.sources.tables import read_table
from recordflow.sources.versioned import write_version

# Users created before this instant are removed by the cascade job.
CASCADE_CUTOFF = dt.datetime(2023, 6, 1)

# Columns of the comments table read by default.
COMMENT_COLUMNS = ("id", "user_id", "photo_id", "contents")


def _photo_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "users"), read_table(spark, data_dir, "photos"),
            read_table(spark, data_dir, "comments"))


def table_select(spark: SparkSession, data_dir: str, columns=COMMENT_COLUMNS) -> DataFrame:
    return ops.table_select(read_table(spark, data_dir, "comments"), columns)


def insert_with_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every admin as a new user with the next serial ids; write and return the table."""
    users = read_table(spark, data_dir, "users")
    extended = ops.insert_with_serial(users, ops.admins_as_users(read_table(spark, data_dir, "admins")))
    path = write_version(spark, extended, job_dir(spark, "users_with_admins", data_dir))
    return spark.read.parquet(path)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.primary_key_check(read_table(spark, data_dir, "policies"), "PID")


def comment_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    users, photos, comments = _photo_tables(spark, data_dir)
    return ops.comment_key_check(comments, users, photos)


def varchar_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    users, photos, comments = _photo_tables(spark, data_dir)
    return ops.varchar_length_check({"users": users, "photos": photos, "comments": comments})


def cascade_delete(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CASCADE_CUTOFF) -> DataFrame:
    """Remove users created before ``cutoff`` with their photos and comments.

    The surviving tables are written as new versions under the job's folder;
    the report counts rows before and after from the inputs and the written
    tables.
    """
    users, photos, comments = _photo_tables(spark, data_dir)
    survivors = ops.cascade_delete(users, photos, comments, F.col("created_at") < F.lit(cutoff))[:3]
    base = job_dir(spark, "cascade_delete", data_dir)
    counts = []
    for name, before, after in zip(("users", "photos", "comments"), (users, photos, comments), survivors):
        written = spark.read.parquet(write_version(spark, after, f"{base}/{name}"))
        counts.append(before.select(F.lit(name).alias("table_name"), F.lit(1).alias("_before")))
        counts.append(written.select(F.lit(name).alias("table_name"), F.lit(0).alias("_before")))
    rows = counts[0]
    for c in counts[1:]:
        rows = rows.unionByName(c)
    report = rows.groupBy("table_name").agg(
        F.sum("_before").cast("bigint").alias("n_before"), F.count_if(F.col("_before") == 0).alias("n_after")
    )
    return report.select("table_name", "n_before", (F.col("n_before") - F.col("n_after")).alias("n_removed"), "n_after")


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    users, photos, comments = _photo_tables(spark, data_dir)
    return ops.user_activity_summary(users, photos, comments)
