import datetime as dt

import pytest

from recordflow.operators import text as ops
from recordflow.operators import text_sql as sql
from recordflow.plans import text as plans
from tests.oracle import assert_matches_sql, duck

CASES = [
    (plans.numbered_lines, sql.NUMBERED_LINES_SQL),
    (plans.text_substitute, sql.TEXT_SUBSTITUTE_SQL),
    (plans.substituted_lines, sql.SUBSTITUTED_LINES_SQL),
    (plans.matching_line_fields, sql.MATCHING_LINE_FIELDS_SQL),
    (plans.log_filter_format, sql.LOG_FILTER_FORMAT_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, query):
    assert_matches_sql(job(spark, sf001), duck(sf001), query)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, query):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), duck(odd), query)


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def test_line_splitting_edges(spark):
    docs = _docs(spark, [(1, "a\n\nb\n"), (2, ""), (3, None), (4, "x\r\ny"), (5, "\n"), (6, "only")])
    got = sorted((r.doc_id, r.line_no, r.line) for r in ops.numbered_lines(docs).collect())
    assert got == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (4, 1, "x\r"), (4, 2, "y"), (5, 1, ""), (6, 1, "only")]
    limited = sorted((r.doc_id, r.line_no) for r in ops.numbered_lines(docs, limit=1).collect())
    assert limited == [(1, 1), (4, 1), (5, 1), (6, 1)]


def test_nth_occurrence_counts_without_overlap(spark):
    lines = spark.createDataFrame(
        [(1, "aaa"), (2, "aaaa"), (3, "a$a.a"), (4, "x"), (5, "aa\raa")], "doc_id bigint, line string"
    )
    got = {r.doc_id: r.line for r in ops.text_substitute(lines, "aa", "$1\\", occurrence=2).collect()}
    assert got == {1: "aaa", 2: "aa$1\\", 3: "a$a.a", 4: "x", 5: "aa\r$1\\"}
    dots = {r.doc_id: r.line for r in ops.text_substitute(lines, ".", "!", occurrence=1).collect()}
    assert dots[3] == "a$a!a"


def test_case_insensitive_substitution_is_ascii_only(spark):
    lines = spark.createDataFrame([(1, "Le lE le"), (2, "lé"), (3, "none")], "doc_id bigint, line string")
    got = {r.doc_id: r.line for r in ops.substituted_lines(lines, "le", "LE", ignore_case=True).collect()}
    assert got == {1: "LE LE LE"}


def test_matching_fields_and_copies(spark):
    t = dt.datetime(2024, 1, 1)
    text = "MemTotal: 1 kB\n  SwapTotal:\t 2048  kB  extra  \nSwapFree:\nNoSwap here\n"
    snaps = spark.createDataFrame([("h", t, text), ("h", t, text)], "host string, collected_at timestamp_ntz, meminfo string")
    got = sorted(tuple(r) for r in ops.matching_line_fields(snaps, ["host", "collected_at"], "meminfo", "Swap").collect())
    assert got == [
        ("h", t, 1, "SwapTotal:", "2048", "kB  extra"),
        ("h", t, 2, "SwapFree:", None, None),
        ("h", t, 3, "NoSwap", "here", None),
    ]


def test_log_lines(spark):
    t = dt.datetime(2024, 2, 3, 4, 5, 6, 789000)
    logs = spark.createDataFrame(
        [("h", t, "syslog", "sshd", 12, "ERROR", "bad\nthing"), ("h", t, "syslog", "cron", None, "error", "x"),
         ("h", t, "reboot", "system", None, None, "boot"), ("h", t, "syslog", "k", None, None, "m")],
        "host string, ts timestamp_ntz, kind string, program string, pid bigint, level string, message string",
    )
    assert [r.line for r in ops.log_filter_format(logs).collect()] == ["2024-02-03 04:05:06 h sshd[12]: ERROR bad\nthing"]
    verbose = sorted(r.line for r in ops.log_filter_format(logs, verbose=True).collect())
    assert verbose == ["2024-02-03 04:05:06 h cron: error x", "2024-02-03 04:05:06 h k: - m",
                       "2024-02-03 04:05:06 h sshd[12]: ERROR bad\nthing"]


def test_matching_fields_with_chosen_names(spark):
    t = dt.datetime(2024, 1, 1)
    snaps = spark.createDataFrame([("h", t, "SwapTotal: 10 kB\nSwapFree:  4  kB  x\n")],
                                  "host string, collected_at timestamp_ntz, meminfo string")
    out = ops.matching_line_fields(snaps, ["host", "collected_at"], "meminfo", "Swap", names=("name", "rest"))
    assert out.columns == ["host", "collected_at", "match_no", "name", "rest"]
    assert sorted((r.match_no, r.name, r.rest) for r in out.collect()) == [(1, "SwapTotal:", "10 kB"), (2, "SwapFree:", "4  kB  x")]
