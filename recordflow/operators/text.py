"""Line-oriented text jobs over document and log tables.

Documents are split into lines on LF and exploded in place, so every job is
a narrow, per-partition plan with no shuffle; substitutions and field
splitting are Java regular expressions evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _quote(literal: str) -> str:
    """A Java regex matching ``literal`` exactly."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _replacement(text: str) -> str:
    """``text`` escaped for use as a literal Java regex replacement."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def split_lines(text: Column) -> Column:
    """The LF-separated lines of ``text``: a final LF adds no empty line; empty or NULL text has none."""
    parts = F.split(text, "\n", -1)
    trimmed = F.when(text.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return F.when(text.isNull() | (F.length(text) == 0), F.array().cast("array<string>")).otherwise(trimmed)


def numbered_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int | None = None) -> DataFrame:
    """One row per line: ``(key, line_no, line)`` with ``line_no`` from 1, optionally only the first ``limit``."""
    lines = split_lines(F.col(text))
    if limit is not None:
        lines = F.slice(lines, 1, limit)
    return docs.select(key, F.posexplode(lines).alias("_pos", "line")).select(
        key, (F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    )


def replace_nth(line: Column, literal: str, repl: str, occurrence: int) -> Column:
    """Replace only the ``occurrence``-th non-overlapping match of ``literal`` (1-based).

    An anchored lazy prefix skips exactly ``occurrence - 1`` matches, so the
    earliest left-to-right occurrences are counted; lines with fewer
    occurrences do not match and stay as they are.
    """
    if occurrence < 1:
        raise ValueError("occurrence counts from 1")
    q = _quote(literal)
    pattern = f"(?s)\\A(?<pre>(?:.*?{q}){{{occurrence - 1}}}.*?){q}"
    return F.regexp_replace(line, pattern, "${pre}" + _replacement(repl))


def replace_all(line: Column, literal: str, repl: str, ignore_case: bool = False) -> Column:
    """Replace every non-overlapping match; ``ignore_case`` folds ASCII letters only."""
    flags = "(?i)" if ignore_case else ""
    return F.regexp_replace(line, flags + _quote(literal), _replacement(repl))


def text_substitute(lines: DataFrame, literal: str, repl: str, occurrence: int | None = 1,
                    ignore_case: bool = False, line: str = "line") -> DataFrame:
    """Every line with the ``occurrence``-th match replaced (every match when ``occurrence`` is None)."""
    if occurrence is None:
        new = replace_all(F.col(line), literal, repl, ignore_case)
    else:
        if ignore_case:
            raise ValueError("case-insensitive matching is offered for global substitution only")
        new = replace_nth(F.col(line), literal, repl, occurrence)
    return lines.withColumn(line, new)


def substituted_lines(lines: DataFrame, literal: str, repl: str, ignore_case: bool = False,
                      line: str = "line") -> DataFrame:
    """Only the lines containing the pattern, with every match replaced."""
    flags = "(?i)" if ignore_case else ""
    hit = F.col(line).rlike(flags + _quote(literal))
    return lines.where(hit).withColumn(line, replace_all(F.col(line), literal, repl, ignore_case))


def matching_line_fields(docs: DataFrame, keys: list[str], text: str, literal: str,
                         names: Sequence[str] = ("f1", "f2", "rest")) -> DataFrame:
    """Lines containing ``literal``, numbered per document and split into fields called ``names``.

    Each matching line is stripped of outer spaces and tabs and split on runs
    of them into at most ``len(names)`` fields, so the last one keeps the
    remainder with its inner spacing; absent fields are NULL.  Documents may be stored more than once as exact copies: the
    copies' lines share a number under ``dense_rank`` and are then dropped,
    in the same partitioning as the numbering, so only matched lines are
    shuffled, once.
    """
    exploded = docs.select(*keys, F.posexplode(split_lines(F.col(text))).alias("_pos", "line"))
    matched = exploded.where(F.col("line").contains(literal))
    stripped = F.regexp_replace(F.col("line"), r"\A[ \t]+|[ \t]+\z", "")
    parts = F.split(stripped, "[ \t]+", len(names))
    with_no = matched.select(*keys, "_pos", *[F.get(parts, i).alias(n) for i, n in enumerate(names)])
    w = Window.partitionBy(*keys).orderBy("_pos")
    numbered = with_no.select(*keys, F.dense_rank().over(w).cast("int").alias("match_no"), *names)
    return numbered.dropDuplicates([*keys, "match_no"])


def log_filter_format(records: DataFrame, verbose: bool = False) -> DataFrame:
    """Syslog records as ``<time> <host> <program>[<pid>]: <level> <message>`` lines.

    Only records of kind ``syslog`` are formatted; unless ``verbose``, only
    those whose level is exactly ``ERROR``.  The pid part is left out when
    the pid is NULL and a NULL level is written ``-``.
    """
    logs = records.where(F.col("kind") == "syslog")
    if not verbose:
        logs = logs.where(F.col("level") == "ERROR")
    pid = F.when(F.col("pid").isNull(), F.lit("")).otherwise(F.concat(F.lit("["), F.col("pid").cast("string"), F.lit("]")))
    line = F.concat(
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss"), F.lit(" "), F.col("host"), F.lit(" "), F.col("program"), pid,
        F.lit(": "), F.coalesce(F.col("level"), F.lit("-")), F.lit(" "), F.col("message"),
    )
    return logs.select("host", "ts", line.alias("line"))

