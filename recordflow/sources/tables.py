"""Reading the stored tables of a data folder, as batches or as streams."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table, read whole; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def input_state(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """A short tag of the tables' files: their names, sizes and times.  It changes whenever a table does."""
    jvm = spark._jvm
    seen = []
    for name in names:
        p = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        files = p.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(p, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{name} {f.getPath().getName()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()[:12]


def stream_source(spark: SparkSession, data_dir: str, name: str) -> str:
    """What a stream over a table reads, as the key of its job folder.

    A folder of files grows by new files, which the stream picks up.  A
    table stored as one file grows only by being replaced, which a file stream
    never notices, so the file's state is part of the key: a replaced file is
    read afresh.
    """
    if _is_dir(spark, table_path(data_dir, name)):
        return data_dir
    return f"{data_dir.rstrip('/')}#{input_state(spark, data_dir, [name])}"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stored table as an append-only stream of its Parquet files.

    A table stored as a folder is watched directly.  A table stored as a
    single file is watched through its folder with a file-name filter,
    because a file stream needs a folder to list.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
