import datetime as dt

import pytest
from pyspark.sql import functions as F

from recordflow.functions.ids import gapless_ids
from recordflow.operators import constraints as ops
from recordflow.operators import constraints_sql as sql
from recordflow.plans import constraints as plans
from tests.oracle import assert_matches_sql, duck

CASES = [
    (plans.table_select, sql.TABLE_SELECT_SQL),
    (plans.insert_with_serial, sql.INSERT_WITH_SERIAL_SQL),
    (plans.primary_key_check, sql.PRIMARY_KEY_CHECK_SQL),
    (plans.comment_key_check, sql.COMMENT_KEY_CHECK_SQL),
    (plans.varchar_length_check, sql.VARCHAR_LENGTH_CHECK_SQL),
    (plans.cascade_delete, sql.CASCADE_DELETE_SQL),
    (plans.user_activity_summary, sql.USER_ACTIVITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, query):
    assert_matches_sql(job(spark, sf001), duck(sf001), query)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, query):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), duck(odd), query)


def test_gapless_ids_are_consecutive_across_buckets(spark):
    # Many ties and a NULL in the order key; ids must still be 11..(10+n) in key order.
    rows = [(k % 7 if k % 13 else None, f"r{k}") for k in range(500)]
    df = spark.createDataFrame(rows, "k bigint, v string")
    out = gapless_ids(df, ["k"], 10, buckets=6).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(11, 511))
    ordered = sorted(out, key=lambda r: r.id)
    keys = [r.k for r in ordered]
    assert keys == sorted(keys, key=lambda k: (k is not None, k if k is not None else 0))


def test_varchar_length_counts_code_points_and_only_trailing_spaces(spark):
    df = spark.createDataFrame(
        [(1, "é" * 50), (2, "a" * 50 + "   "), (3, "a" * 50 + "\t"), (4, "a" * 49 + " \n"), (5, None), (6, "😀" * 51)],
        "id bigint, username string",
    )
    got = {r.id: r.length for r in ops.varchar_length_check({"users": df}).collect()}
    assert got == {3: 51, 4: 51, 6: 51}


def test_cascade_removes_comment_reached_twice_once(spark):
    users = spark.createDataFrame([(1, "old", dt.datetime(2023, 1, 1)), (2, "new", dt.datetime(2024, 1, 1))],
                                  "id bigint, username string, created_at timestamp_ntz")
    photos = spark.createDataFrame([(10, "u", 1), (11, "u", 2), (12, "u", None), (13, "u", 99)],
                                   "id bigint, url string, user_id bigint")
    comments = spark.createDataFrame(
        [(100, "c", 1, 10), (101, "c", 2, 10), (102, "c", 1, 11), (103, "c", 2, 11), (104, "c", None, None)],
        "id bigint, contents string, user_id bigint, photo_id bigint",
    )
    u, p, c, report = ops.cascade_delete(users, photos, comments, F.col("created_at") < F.lit(dt.datetime(2023, 6, 1)))
    assert sorted(r.id for r in u.collect()) == [2]
    assert sorted(r.id for r in p.collect()) == [11, 12, 13]
    assert sorted(r.id for r in c.collect()) == [103, 104]
    got = {r.table_name: (r.n_before, r.n_removed, r.n_after) for r in report.collect()}
    assert got == {"users": (2, 1, 1), "photos": (4, 1, 3), "comments": (5, 3, 2)}


def test_primary_key_check_counts_exact_repeats(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "d"), (3, "e")], "PID bigint, x string")
    got = {(r.PID, r.problem): r.n_rows for r in ops.primary_key_check(df, "PID").collect()}
    assert got == {(1, "duplicate"): 2, (None, "null"): 2}


def test_gapless_ids_spread_a_hot_value_and_order_by_text(spark):
    # A third of the rows share one order value; a text order key also works.
    rows = [("hot" if k % 3 == 0 else f"k{k:04d}", k) for k in range(900)]
    df = spark.createDataFrame(rows, "name string, v bigint")
    out = gapless_ids(df, ["name"], 0, buckets=5).collect()
    assert sorted(r.id for r in out) == list(range(1, 901))
    by_id = [(r.name, r.v) for r in sorted(out, key=lambda r: r.id)]
    assert by_id == sorted(rows)


def test_cascade_over_a_general_key_graph(spark):
    # Invented tables: a <- b <- c, and d referencing both a and b; keys are not named id.
    a = spark.createDataFrame([(1, True), (2, False), (3, None)], "aid int, old boolean")
    b = spark.createDataFrame([(10, 1), (11, 2), (12, None), (13, 9)], "bid int, a_ref int")
    c = spark.createDataFrame([(100, 10), (101, 11), (102, 12)], "cid int, b_ref int")
    d = spark.createDataFrame([(1000, 2, 10), (1001, 1, 11), (1002, 2, 11), (1003, None, None)], "did int, a_ref int, b_ref int")
    keys = [
        ops.ForeignKey("b", "a_ref", "a", "aid"), ops.ForeignKey("c", "b_ref", "b", "bid"),
        ops.ForeignKey("d", "a_ref", "a", "aid"), ops.ForeignKey("d", "b_ref", "b", "bid"),
    ]
    flagged = ops.cascade_removal({"a": a, "b": b, "c": c, "d": d}, keys, "a", F.col("old"), ["a", "b", "c", "d"])
    gone = {name: sorted(r[0] for r in df.where("_gone").collect()) for name, df in flagged.items()}
    assert gone == {"a": [1], "b": [10], "c": [100], "d": [1000, 1001]}
    report = {r.table_name: (r.n_before, r.n_removed, r.n_after) for r in ops.removal_report(flagged).collect()}
    assert report == {"a": (3, 1, 2), "b": (4, 1, 3), "c": (3, 1, 2), "d": (4, 2, 2)}


def test_primary_key_check_on_a_composite_key(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/lineitem.parquet")
    got = ops.primary_key_check(lines, ["l_orderkey", "l_linenumber"])
    expected = duck(sf001).sql(
        f"SELECT l_orderkey, l_linenumber, count(*) AS n FROM read_parquet('{sf001}/lineitem.parquet') "
        "GROUP BY ALL HAVING count(*) > 1 OR l_orderkey IS NULL OR l_linenumber IS NULL"
    ).fetchall()
    assert sorted((r.l_orderkey, r.l_linenumber, r.n_rows) for r in got.collect()) == sorted(expected)
    assert {r.problem for r in got.collect()} <= {"duplicate", "null"}
