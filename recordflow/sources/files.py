"""CSV and Parquet readers and writers, and the JDBC table scan.

CSV defaults lose data: they cut microseconds, trim blanks and escape quotes
with a backslash.  The options here keep values intact through a round trip.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, TimestampNTZType, TimestampType

from recordflow.sources.outputs import replace_output

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

# An empty field without quotes is NULL and one in quotes is empty text, so no text may stand for NULL when reading.
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\x00",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
}


def _csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns written as JSON text, since CSV holds only scalars."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def csv_export(df: DataFrame, path: str) -> None:
    """Replace ``path`` (missing or an earlier export) with a CSV folder: header line, no index column, values kept exactly."""
    replace_output(_csv_ready(df), path, "csv", options=CSV_WRITE_OPTIONS)


def parquet_export(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace ``path`` (missing or an earlier export) with a Parquet folder."""
    replace_output(df, path, partition_by=partition_by)


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV with a header, quoted fields and embedded newlines; blank lines are skipped.

    With no schema, types are inferred in one pass over the files; inferred
    timestamps are then read as TIMESTAMP_NTZ (wall-clock values, as the
    exports write them) instead of the session-zoned type inference picks.
    """
    r = spark.read.options(**CSV_READ_OPTIONS)
    if schema is None:
        inferred = r.option("inferSchema", "true").option("preferDate", "true").csv(path).schema
        schema = StructType([
            StructField(f.name, TimestampNTZType() if isinstance(f.dataType, TimestampType) else f.dataType, f.nullable)
            for f in inferred.fields
        ])
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def jdbc_scan(
    spark: SparkSession,
    options: Mapping[str, str],
    table: str,
    partitioning: Mapping[str, str | int] | None = None,
) -> DataFrame:
    """Read a database table by its quoted, case-sensitive name.

    ``options`` carry the connection (url, user, password, driver) and are
    passed through untouched; they are never logged.  ``partitioning`` with
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``
    splits the read into parallel range queries.  Timestamps without zone
    load as TIMESTAMP_NTZ, and filters on them are pushed to the database.
    """
    r = spark.read.format("jdbc").options(**{k: str(v) for k, v in options.items()})
    r = r.option("dbtable", table).option("preferTimestampNTZ", "true").option("pushDownPredicate", "true")
    if partitioning:
        r = r.options(**{k: str(v) for k, v in partitioning.items()})
    return r.load()


def quoted_name(*parts: str) -> str:
    """A case-sensitive SQL name such as ``"public"."Claims"``."""
    return ".".join('"' + p.replace('"', '""') + '"' for p in parts)
