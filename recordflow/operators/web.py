"""Extraction from landed web pages: tables, records, titles, text and elements.

Pages are rows ``(page_id, html)`` or ``(page_id, content BINARY)``; trees
exist only inside tasks.  Row-producing extractions run as ``mapInPandas``
over Arrow batches, scalar ones as pandas UDFs, and the repairs applied to
extracted rows (title rows, split headers, positional columns) are plain
array expressions on the JVM.  A page that cannot be parsed gives what the
lenient parser recovers and never fails the job.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordflow.functions import html as h


def glob_regex(glob: str) -> str:
    """A Java regex for a file-name glob: ``*`` any run of characters, ``?`` one character."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append("\\Q" + ch + "\\E")
    return "(?s)^" + "".join(out) + "$"


def landed_pages(landed_files: DataFrame, glob: str = "*.html") -> DataFrame:
    """Landed files whose name matches ``glob``, as ``(page_id, path, html)``.

    Content is decoded as UTF-8 with each invalid sequence replaced by U+FFFD
    on the JVM; empty files give ''.
    """
    name = F.regexp_extract("path", r"[^/]*$", 0)
    rows = landed_files.where(name.rlike(glob_regex(glob)))
    return rows.select(
        F.col("file_id").alias("page_id"), "path",
        F.make_valid_utf8(F.col("content").cast("string")).alias("html"),
    )


def page_files_scan(spark, root: str, glob: str = "*.html") -> DataFrame:
    """Files under ``root`` whose name matches ``glob``, as ``(path, html)``, read in parallel.

    Spark's file source lists the folder: it leaves out zero-length files and
    names starting with ``_`` or ``.``.  Landing tables (``landed_pages``)
    keep empty files as ``''``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(root)
    return files.select("path", F.make_valid_utf8(F.col("content").cast("string")).alias("html"))


def html_pages(landed_files: DataFrame) -> DataFrame:
    """``(page_id, content)`` of the landed ``.html`` files."""
    return landed_files.where(F.col("path").endswith(".html")).select(F.col("file_id").alias("page_id"), "content")


def _rows_mapper(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        ids, t_idx, r_idx, cells = [], [], [], []
        for pid, content in zip(pdf["page_id"].tolist(), pdf["content"].tolist()):
            for t, r, c in h.table_rows(h.parse(h.decode_page(content))):
                ids.append(pid)
                t_idx.append(t)
                r_idx.append(r)
                cells.append(c)
        yield pd.DataFrame({
            "page_id": pd.Series(ids, dtype="int64"), "table_idx": pd.Series(t_idx, dtype="int32"),
            "row_idx": pd.Series(r_idx, dtype="int32"), "cells": pd.Series(cells, dtype="object"),
        })


TABLE_ROWS_SCHEMA = "page_id bigint, table_idx int, row_idx int, cells array<string>"


def html_table_rows(pages: DataFrame) -> DataFrame:
    """Every row of every table as its list of stripped cell texts, in document order."""
    return pages.select("page_id", "content").mapInPandas(_rows_mapper, TABLE_ROWS_SCHEMA)


def _records_mapper(table_idx: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            ids, r_idx, recs, ok = [], [], [], []
            for pid, content in zip(pdf["page_id"].tolist(), pdf["content"].tolist()):
                for r, rec, w in h.table_records(h.parse(h.decode_page(content)), table_idx):
                    ids.append(pid)
                    r_idx.append(r)
                    recs.append(rec)
                    ok.append(w)
            yield pd.DataFrame({
                "page_id": pd.Series(ids, dtype="int64"), "row_idx": pd.Series(r_idx, dtype="int32"),
                "record": pd.Series(recs, dtype="object"), "width_ok": pd.Series(ok, dtype="bool"),
            })

    return run


def html_table_records(pages: DataFrame, table_idx: int = 1) -> DataFrame:
    """Records of each page's table ``table_idx``, named by its header cells."""
    return pages.select("page_id", "content").mapInPandas(
        _records_mapper(table_idx), "page_id bigint, row_idx int, record map<string,string>, width_ok boolean"
    )


def ragged_to_columns(rows: DataFrame, width: int = 7, prefix: str = "c") -> DataFrame:
    """Cells spread over ``width`` positional columns; short rows padded with NULL."""
    keys = [c for c in rows.columns if c != "cells"]
    return rows.select(*keys, *[F.get("cells", i).alias(f"{prefix}{i}") for i in range(width)])


def _collapsed(cells: Column) -> Column:
    return F.concat(
        F.array(F.array_join(cells, "")),
        F.array_repeat(F.lit(None).cast("string"), F.greatest(F.size(cells) - 1, F.lit(0))),
    )


def collapse_title_row(rows: DataFrame, row_idx: int = 0, idx_col: str = "row_idx") -> DataFrame:
    """The row at ``row_idx`` folded into its first cell; the other cells become NULL."""
    cells = F.when(F.col(idx_col) == row_idx, _collapsed(F.col("cells"))).otherwise(F.col("cells"))
    return rows.withColumn("cells", cells)


def _merge_at(cells: Column, p: int) -> Column:
    merged = F.concat(
        F.slice(cells, 1, p) if p > 0 else F.array().cast("array<string>"),
        F.array(F.concat(F.get(cells, p), F.get(cells, p + 1))),
        F.slice(cells, p + 3, F.greatest(F.size(cells), F.lit(1))),
    )
    return F.when(F.size(cells) > p + 1, merged).otherwise(cells)


def merge_header_cells(
    rows: DataFrame, row_idx: int = 1, positions: Sequence[int] = (2, 3), idx_col: str = "row_idx"
) -> DataFrame:
    """Join cell ``p`` with its right neighbour and drop the neighbour, for each position in turn."""
    cells = F.col("cells")
    fixed = cells
    for p in positions:
        fixed = _merge_at(fixed, p)
    return rows.withColumn("cells", F.when(F.col(idx_col) == row_idx, fixed).otherwise(cells))


def settlement_grid(rows: DataFrame, width: int = 7) -> DataFrame:
    """All table rows of each page stacked, title and header rows repaired, spread over columns.

    ``row_no`` numbers a page's rows across its tables; the window holds one
    page's rows only.
    """
    w = Window.partitionBy("page_id").orderBy("table_idx", "row_idx")
    stacked = rows.select("page_id", (F.row_number().over(w) - 1).cast("int").alias("row_no"), "cells")
    repaired = merge_header_cells(collapse_title_row(stacked, 0, "row_no"), 1, (2, 3), "row_no")
    return ragged_to_columns(repaired, width)


# Header names of the company table and the output columns they fill.
COMPANY_COLUMNS = [
    ("rank", "Rank"), ("name", "Name"), ("industry", "Industry"),
    ("revenue_usd_millions", "Revenue (USD millions)"), ("revenue_growth", "Revenue growth"),
    ("employees", "Employees"), ("headquarters", "Headquarters"),
]


def company_records(records: DataFrame) -> DataFrame:
    """Well-formed company records, with columns taken by header name (NULL when absent)."""
    ok = records.where(F.col("width_ok"))
    return ok.select("page_id", "row_idx", *[F.col("record").getItem(hdr).alias(col) for col, hdr in COMPANY_COLUMNS])


def _scalar_udf(fn, return_type: str):
    @F.pandas_udf(return_type)
    def run(content: pd.Series) -> pd.Series:
        return pd.Series([fn(h.parse(h.decode_page(c))) for c in content], dtype="object")

    return run


def _title(root: h.Element) -> str | None:
    for el in root.descendants("title"):
        return el.text().strip()
    return None


def html_title(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", _scalar_udf(_title, "string")(F.col("content")).alias("title"))


def html_text(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", _scalar_udf(h.visible_text, "string")(F.col("content")).alias("text"))


def html_find_first(pages: DataFrame, tag: str = "th", css_class: str | None = None) -> DataFrame:
    def first(root: h.Element) -> str | None:
        found = h.matches(root, tag, css_class)
        return found[0].text().strip() if found else None

    return pages.select("page_id", _scalar_udf(first, "string")(F.col("content")).alias("text"))


def html_find_all(pages: DataFrame, tag: str = "table", css_class: str | None = "wide") -> DataFrame:
    @F.pandas_udf("array<string>")
    def all_texts(content: pd.Series) -> pd.Series:
        return pd.Series(
            [[el.text().strip() for el in h.matches(h.parse(h.decode_page(c)), tag, css_class)] for c in content],
            dtype="object",
        )

    found = pages.select("page_id", all_texts(F.col("content")).alias("_m"))
    return found.select("page_id", F.posexplode("_m").alias("position", "text")).select(
        "page_id", F.col("position").cast("int").alias("position"), "text"
    )
