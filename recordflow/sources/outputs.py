"""Replacing earlier job outputs, and nothing else.

Jobs re-run with the same parameters replace their earlier outputs (an
export of the same name, a batch folder re-written after a lost commit).
Before Spark's overwrite removes the target, the target is checked to be
such an output: a folder holding only Spark's part files, markers, checksum
files and partition folders.  Anything else (a file, a folder of other
data, a mistaken path) is refused, so a wrong argument can never delete
unrelated data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def _is_output_entry(name: str, is_dir: bool) -> bool:
    if is_dir:
        return "=" in name or name == "_temporary" or name == "_spark_metadata"
    return name.startswith(("part-", "_SUCCESS", "_committed", "_started", ".")) or name.endswith(".crc")


def is_replaceable(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is missing or holds only an earlier Spark output."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return True
    if not fs.getFileStatus(p).isDirectory():
        return False
    return all(_is_output_entry(st.getPath().getName(), st.isDirectory()) for st in fs.listStatus(p))


def replace_output(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] | None = None,
                   options: Mapping[str, str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing an earlier output there; refuse to replace anything else."""
    if not is_replaceable(df.sparkSession, path):
        raise FileExistsError(f"{path} exists and is not an earlier output of a Spark job; not replacing it")
    w = df.write.mode("overwrite").format(fmt)
    if options:
        w = w.options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
