"""Bulk payload jobs over landed files: Base64 armour, JSON bodies, CSV exports, duplicates.

Armouring is keyless Base64 between certificate marker lines: it protects
line-oriented transport, not secrecy.  Encoding and decoding run on the JVM
with built-in functions; JSON acceptance and CSV parsing use Python helpers
in Arrow-batched UDFs because their exact rules differ from Spark's parsers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from recordflow.functions import payload as p
from recordflow.functions.latest import greatest_per_key
from recordflow.sources.versioned import read_latest, write_version

BEGIN = "-----BEGIN CERTIFICATE-----"
END = "-----END CERTIFICATE-----"
LINE_WIDTH = 64


def with_suffix(files: DataFrame, suffix: str) -> DataFrame:
    return files.where(F.col("path").endswith(suffix))


def armor(content: Column, width: int = LINE_WIDTH) -> Column:
    """Padded Base64 of ``content`` cut into lines of ``width``, each ending LF, between marker lines."""
    b64 = F.regexp_replace(F.base64(content), r"[\r\n]", "")
    lines = F.regexp_extract_all(b64, F.lit(f"(.{{1,{width}}})"), 1)
    body = F.when(F.length(b64) > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise(F.lit(""))
    return F.concat(F.lit(BEGIN + "\n"), body, F.lit(END + "\n"))


def armor_encode(files: DataFrame) -> DataFrame:
    """Armour every landed ``.csv`` export."""
    return with_suffix(files, ".csv").select("file_id", armor(F.col("content")).alias("armored"))


# First BEGIN line, then the nearest END line; the body between them may be empty.
_ARMOR = r"(?s)(?:\A|\n)" + BEGIN + r"\n(?:(.*?)\n)?" + END + r"(?:\n|\z)"
_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def dearmor(content: Column) -> tuple[Column, Column]:
    """``(ok, bytes)`` of an armoured file; malformed input gives ``(false, NULL)``."""
    text = F.regexp_replace(F.make_valid_utf8(content.cast("string")), "\r\n", "\n")
    found = text.rlike(_ARMOR)
    body = F.regexp_replace(F.regexp_extract(text, _ARMOR, 1), r"[ \t\r\n]", "")
    ok = found & body.rlike(_BASE64)
    return ok, F.when(ok, F.unbase64(body))


def armor_decode(files: DataFrame) -> DataFrame:
    """Restore every landed ``.enc`` file, flagging malformed ones instead of failing."""
    ok, raw = dearmor(F.col("content"))
    return with_suffix(files, ".enc").select("file_id", ok.alias("ok"), raw.alias("content"))


@F.pandas_udf(StructType([StructField("status", IntegerType()), StructField("data", StringType())]))
def _validate(content: pd.Series) -> pd.DataFrame:
    status, data = [], []
    for c in content:
        accepted, text, _ = p.decode_json(c)
        status.append(200 if accepted else 400)
        data.append(text)
    return pd.DataFrame({"status": pd.Series(status, dtype="int32"), "data": pd.Series(data, dtype="object")})


def json_validate(files: DataFrame) -> DataFrame:
    """Status 200 with the decoded text for an accepted ``.json`` body, else 400 and NULL."""
    v = with_suffix(files, ".json").select("file_id", _validate(F.col("content")).alias("_v"))
    return v.select("file_id", "_v.status", "_v.data")


@F.pandas_udf(DoubleType())
def _temperature(content: pd.Series, hour: pd.Series) -> pd.Series:
    out = []
    for c, h in zip(content, hour):
        accepted, _, value = p.decode_json(c)
        out.append(p.temperature_at(value, None if pd.isna(h) else int(h)) if accepted else None)
    return pd.Series(out, dtype="float64")


@F.pandas_udf(StringType())
def _label(t: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(v) else p.degrees_label(float(v)) for v in t], dtype="object")


def forecast_at_hour(files: DataFrame) -> DataFrame:
    """Temperature at the landing hour from each stored forecast, labelled in degrees."""
    rows = with_suffix(files, ".json").select(
        "file_id", F.hour("landed_at").cast("int").alias("hour"), "content"
    )
    t = rows.select("file_id", "hour", _temperature(F.col("content"), F.col("hour")).alias("temperature"))
    return t.select("file_id", "hour", "temperature", _label(F.col("temperature")).alias("label"))


def landed_file_dedup(files: DataFrame) -> DataFrame:
    """One row per set of byte-identical landings (same path and content): the first landing.

    Copies are grouped by path, length and SHA-256 of the content, so file
    bodies never cross the shuffle; the earliest landing (then smallest id)
    is chosen by a partially aggregated ``min``.
    """
    keyed = files.select(
        "path", "length", F.sha2(F.col("content"), 256).alias("_h"),
        F.struct("landed_at", "file_id").alias("_first"),
    )
    g = keyed.groupBy("path", "length", "_h").agg(F.min("_first").alias("_first"), F.count(F.lit(1)).alias("n_copies"))
    return g.select("_first.file_id", "path", "_first.landed_at", "length", "n_copies")


CLAIM_EXPORT_FIELDS = ["CID", "Status", "CAmt", "EID", "HEID", "UID", "PID", "created_on", "updated_on"]
_TYPES = {
    "CID": "bigint", "Status": "string", "CAmt": "double", "EID": "bigint", "HEID": "bigint", "UID": "bigint",
    "PID": "bigint", "created_on": "timestamp_ntz", "updated_on": "timestamp_ntz",
}


def _csv_mapper(keys: list[str]):
    """Task function: rows of ``keys`` and the file's ``content`` in, a row of text fields per data line out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            records = [p.csv_records(c) for c in pdf["content"]]
            lines = [rec for recs in records for rec in recs]
            of_file = pdf[keys].loc[pdf.index.repeat([len(recs) for recs in records])].reset_index(drop=True)
            fields = {k: pd.Series([rec.get(k) for rec in lines], dtype="object") for k in CLAIM_EXPORT_FIELDS}
            yield pd.concat([of_file, pd.DataFrame(fields)], axis=1)

    return run


def export_lines(contents: DataFrame) -> DataFrame:
    """Typed claim rows of CSV exports, columns taken by header name, next to the other columns of ``contents``.

    Files are parsed one per record inside tasks (quoted fields may span
    lines); the text fields are then cast on the JVM, timestamps to the
    microsecond.  A value that does not fit its type is NULL.
    """
    keys = [f for f in contents.schema if f.name != "content"]
    layout = ", ".join([*[f"{f.name} {f.dataType.simpleString()}" for f in keys], *[f"{k} string" for k in CLAIM_EXPORT_FIELDS]])
    raw = contents.mapInPandas(_csv_mapper([f.name for f in keys]), layout)
    return raw.select(*[f.name for f in keys], *[F.col(k).try_cast(_TYPES[k]).alias(k) for k in CLAIM_EXPORT_FIELDS])


def export_csv_scan(files: DataFrame) -> DataFrame:
    """Typed claim rows of the landed ``.csv`` exports."""
    return export_lines(with_suffix(files, ".csv").select("file_id", "content"))


# Greatest first decides which exported line stands for a claim.
EXPORT_ORDER = ["updated_on", "landed_at", "file_id", "Status", "CAmt", "EID", "HEID", "UID", "PID", "created_on"]


def export_contents(files: DataFrame) -> DataFrame:
    """``file_id``, ``landed_at`` and plain ``content`` of every landed export; malformed armour has NULL content."""
    ok, raw = dearmor(F.col("content"))
    exports = files.where(F.col("path").endswith(".csv") | F.col("path").endswith(".enc"))
    return exports.select("file_id", "landed_at", F.when(F.col("path").endswith(".csv"), F.col("content")).when(ok, raw).alias("content"))


def merge_exports(previous: DataFrame | None, lines: DataFrame) -> DataFrame:
    """One row per claim over earlier merged rows and new exported lines: the greatest in ``EXPORT_ORDER``, NULL lowest.

    The order covers every column, so loading files again, in another order or in parts changes nothing.
    """
    rows = lines if previous is None else previous.select(*lines.columns).unionByName(lines)
    return greatest_per_key(rows.where(F.col("CID").isNotNull()), ["CID"], EXPORT_ORDER)


def load_exports(spark: SparkSession, files: DataFrame, target: str) -> DataFrame:
    """Merge the exports among ``files`` that were not loaded before into the claims table under ``target``.

    Three tables are kept there as versions: ``claims`` (with the landing time
    its rows are compared by), ``quarantine`` (malformed armoured files) and
    ``loaded`` (ids of files dealt with).  The last is written last: a load
    that stops midway is repeated by the next one, which changes nothing.
    Returns the merged table, read back from storage.
    """
    done, claims, bad = (read_latest(spark, f"{target}/{t}") for t in ("loaded", "claims", "quarantine"))
    new = files if done is None else files.join(done, "file_id", "left_anti")
    contents = export_contents(new)
    merged = write_version(spark, merge_exports(claims, export_lines(contents)), f"{target}/claims")
    malformed = contents.where(F.col("content").isNull()).select("file_id", "landed_at")
    write_version(spark, malformed if bad is None else bad.unionByName(malformed).distinct(), f"{target}/quarantine")
    write_version(spark, new.select("file_id") if done is None else done.unionByName(new.select("file_id")), f"{target}/loaded")
    return spark.read.parquet(merged).select(*CLAIM_EXPORT_FIELDS, "file_id")
