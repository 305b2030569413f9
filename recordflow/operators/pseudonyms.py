"""Releasing claims without showing who made them.

A pseudonym is a keyed hash (HMAC-SHA256) of the customer's id.  Ids have only
sixteen digits, so a plain hash could be undone by trying them all; the
key prevents that.  The caller's secret stays on the driver: a slow hash
turns it into the key, which tasks get as part of their code.  It is in no
column, literal or setting, so it shows up neither in plans nor in Spark's event log.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.customers import customer_latest_records
from recordflow.operators.quality import dq_dob

_PURPOSE = b"recordflow: person behind a claim"
_KEY_ROUNDS = 200_000  # makes guessing a weak secret slow


def pseudonym(value: Column, secret: str) -> Column:
    """64 hexadecimal digits that stand for the whole number ``value`` under ``secret``; NULL has one of its own."""
    key = hashlib.pbkdf2_hmac("sha256", secret.encode(), _PURPOSE, _KEY_ROUNDS)

    def hidden(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.digest(key, v.encode(), "sha256").hex()).astype(object)

    hidden.__annotations__ = {"values": pd.Series, "return": pd.Series}
    return F.pandas_udf(hidden, "string")(F.coalesce(value.cast("string"), F.lit("")))


def birth_years(customers: DataFrame) -> DataFrame:
    """``customer`` (id text) and ``birth_year`` of customers whose latest record has a real date of birth."""
    latest = customer_latest_records(customers.select("UID", "DOB", "updated_on", "rec_id"))
    bad = F.lit(False)
    for rule in dq_dob():
        bad = bad | rule.failed
    return latest.where(~bad).select(F.col("UID").alias("customer"), F.substring_index("DOB", "-", 1).cast("int").alias("birth_year"))


def pseudonymous_claims(current: DataFrame, customers: DataFrame, secret: str) -> DataFrame:
    """One row per claim of ``current``: a ``person`` instead of the customer, the year of birth, and what was claimed.

    The same secret gives a customer the same person in every release.
    """
    named = current.join(birth_years(customers), F.col("UID").cast("string") == F.col("customer"), "left")
    return named.select("CID", pseudonym(F.col("UID"), secret).alias("person"), "birth_year", "Status", "CAmt", "HEID", "created_on")
