import datetime as dt

import pytest

from recordflow.operators import quality as q
from recordflow.operators import quality_sql as sql
from recordflow.plans import quality as plans
from tests.oracle import assert_matches_sql, duck

CASES = [
    (plans.dq_uid, sql.DQ_UID_SQL),
    (plans.dq_name, sql.DQ_NAME_SQL),
    (plans.dq_email, sql.DQ_EMAIL_SQL),
    (plans.dq_password, sql.DQ_PASSWORD_SQL),
    (plans.dq_health_condition, sql.DQ_HEALTH_CONDITION_SQL),
    (plans.dq_dob, sql.DQ_DOB_SQL),
    (plans.dq_pids, sql.DQ_PIDS_SQL),
    (plans.dq_violations, sql.DQ_VIOLATIONS_SQL),
    (plans.dq_verdict, sql.DQ_VERDICT_SQL),
    (plans.customer_quality_report, sql.CUSTOMER_QUALITY_REPORT_SQL),
    (plans.customer_latest_records, sql.CUSTOMER_LATEST_RECORDS_SQL),
    (plans.customer_policy_links, sql.CUSTOMER_POLICY_LINKS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, query):
    assert_matches_sql(job(spark, sf001), duck(sf001), query)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, query):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), duck(odd), query)


def _rules_failed(spark, column, values, rules):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"rec_id long, {column} string")
    df = df.withColumn("UID", df[column]) if column != "UID" else df
    out = {}
    for r in q.dq_violations(df, rules, key=("rec_id",)).collect():
        out.setdefault(values[r.rec_id], set()).add(r.rule)
    return out


def test_uid_checks(spark):
    vals = ["2000000000000001", " 2000000000000001 ", "0200000000000001", "200000000000001", None, "abc", "-200000000000001"]
    got = _rules_failed(spark, "UID", vals, q.dq_uid())
    assert "2000000000000001" not in got and " 2000000000000001 " not in got
    assert got["0200000000000001"] == {"not_16_digits"}
    assert got["200000000000001"] == {"not_16_digits"}
    assert got[None] == {"not_integer", "not_16_digits"}
    assert got["abc"] == {"not_integer", "not_16_digits"}
    assert "-200000000000001" not in got


def test_health_condition_bands(spark):
    vals = ["0", "10", "11", "-1", "2.5", "12.5", "ten", "", None, " 7 "]
    got = _rules_failed(spark, "HealthCondition", vals, q.dq_health_condition())
    assert got == {
        "11": {"out_of_range"}, "-1": {"out_of_range"}, "2.5": {"not_integer"},
        "12.5": {"not_integer", "out_of_range"}, "ten": {"not_integer"}, "": {"not_integer"}, None: {"not_integer"},
    }


def test_dob_dates(spark):
    vals = ["1990-2-9", "1988-02-29", "2023-02-29", "0000-01-01", "09/02/1990", "1990-02-09 10:00", "1990-02-09\n", None]
    got = _rules_failed(spark, "DOB", vals, q.dq_dob())
    assert got == {
        "2023-02-29": {"invalid_date"}, "0000-01-01": {"invalid_date"}, "09/02/1990": {"invalid_date"},
        "1990-02-09 10:00": {"invalid_date"}, "1990-02-09\n": {"invalid_date"}, None: {"not_string"},
    }


def test_name_email_password_pids(spark):
    names = _rules_failed(spark, "Name", ["José", "Ann Lee", "", "Bob\n", "R2D2", None], q.dq_name())
    assert names == {"Ann Lee": {"not_alphabetic"}, "": {"not_alphabetic"}, "Bob\n": {"not_alphabetic"},
                     "R2D2": {"not_alphabetic"}, None: {"not_string"}}
    emails = _rules_failed(spark, "Email", ["a@b.c@d", "a@b", " a@b.co", None], q.dq_email())
    assert emails == {"a@b": {"invalid_email"}, None: {"not_string"}}
    pw = _rules_failed(spark, "Password", ["", " ", None, "x"], q.dq_password())
    assert pw == {"": {"empty"}, None: {"not_string"}}
    pids = _rules_failed(spark, "PIDs", ["[]", "[x]", "[1, 2", "1, 2", "[", None], q.dq_pids())
    assert set(pids) == {"[1, 2", "1, 2", "[", None}


def test_validators_stay_on_the_jvm(spark, sf001):
    df = plans.dq_violations(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_empty_window_is_good(spark, sf001):
    out = plans.customer_quality_report(spark, sf001, as_of=dt.date(1990, 1, 1)).collect()
    assert [tuple(r) for r in out] == [(0, 0, True)]
