"""Properties checked on generated inputs against plain-Python versions of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.operators import claims as claim_ops
from recordflow.operators import constraints as cons
from recordflow.operators import text as ops
from recordflow.operators.warehouse import merge_claims
from recordflow.plans import constraints as cons_plans
from recordflow.sources.tables import read_table

# Small alphabets make matches, overlaps, CR and empty lines frequent.
LINE_TEXT = st.text(alphabet=["a", "b", "é", " ", "\r", "\n", "L", "e", "E", "l"], max_size=30)
PATTERN = st.text(alphabet=["a", "b", "é", "."], min_size=1, max_size=3)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _lines(text):
    if not text:
        return []
    parts = text.split("\n")
    return parts[:-1] if text.endswith("\n") else parts


def _replace_nth(line, pat, repl, n):
    pos, seen = 0, 0
    while True:
        i = line.find(pat, pos)
        if i < 0:
            return line
        seen += 1
        if seen == n:
            return line[:i] + repl + line[i + len(pat):]
        pos = i + len(pat)


@SETTINGS
@given(texts=st.lists(st.one_of(st.none(), LINE_TEXT), min_size=1, max_size=40))
def test_lines_rebuild_the_text(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {}
    for r in ops.numbered_lines(docs).collect():
        got.setdefault(r.doc_id, []).append((r.line_no, r.line))
    for i, t in enumerate(texts):
        assert [line for _, line in sorted(got.get(i, []))] == _lines(t)
        assert [n for n, _ in sorted(got.get(i, []))] == list(range(1, len(_lines(t)) + 1))


@SETTINGS
@given(lines=st.lists(LINE_TEXT, min_size=1, max_size=40), pat=PATTERN, n=st.integers(1, 3),
       repl=st.sampled_from(["o", "$1", "\\", ""]))
def test_nth_replacement_matches_a_plain_scan(spark, lines, pat, n, repl):
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, line string")
    got = {r.doc_id: r.line for r in ops.text_substitute(df, pat, repl, occurrence=n).collect()}
    assert got == {i: _replace_nth(line, pat, repl, n) for i, line in enumerate(lines)}


@SETTINGS
@given(lines=st.lists(LINE_TEXT, min_size=1, max_size=40))
def test_case_insensitive_substitution_matches_python_ascii_rules(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, line string")
    got = {r.doc_id: r.line for r in ops.substituted_lines(df, "le", "LE", ignore_case=True).collect()}
    rx = re.compile("le", re.IGNORECASE | re.ASCII)
    assert got == {i: rx.sub("LE", line) for i, line in enumerate(lines) if rx.search(line)}


def test_cascade_leaves_no_orphans(spark, sf001):
    users, photos, comments = (read_table(spark, sf001, t) for t in ("users", "photos", "comments"))
    removed = F.col("created_at") < F.lit(cons_plans.CASCADE_CUTOFF)
    u, p, c, _ = cons.cascade_delete(users, photos, comments, removed)
    gone_users = users.where(removed).select("id")
    gone_photos = photos.join(p, "id", "left_anti").select("id")
    assert p.join(gone_users, p["user_id"] == gone_users["id"], "left_semi").count() == 0
    assert c.join(gone_users, c["user_id"] == gone_users["id"], "left_semi").count() == 0
    assert c.join(gone_photos, c["photo_id"] == gone_photos["id"], "left_semi").count() == 0
    assert u.count() + users.where(removed).count() == users.count()


def test_loading_the_feed_twice_or_split_equals_loading_it_once(spark, data_root):
    claims = read_table(spark, f"{data_root}/odd", "claims")
    once = merge_claims(None, claims)
    twice = merge_claims(merge_claims(None, claims), claims)
    first, second = claims.randomSplit([0.5, 0.5], seed=3)
    split = merge_claims(merge_claims(None, second), first)
    rows = sorted(map(repr, once.collect()))
    assert sorted(map(repr, twice.collect())) == rows
    assert sorted(map(repr, split.collect())) == rows
    assert once.count() == claims.select("CID").distinct().count()
    assert claim_ops.CLAIM_COLUMNS == once.columns
