"""Picking one row per key by an ordering, with partial aggregation.

``groupBy(keys).agg(max(struct(order..., row)))`` keeps one candidate per key
in each map task before the shuffle, so a key holding a large share of all
rows never sends more than one row per task to its reducer.  Struct ordering
puts NULL below every value and compares strings by code point (UTF-8 byte
order), which is the tie-break rule used throughout the library.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_HOSTS = 500_000  # a host name and a time each: some tens of MB


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    smallest: bool = False,
) -> DataFrame:
    """One row per key: the row greatest (or smallest) in ``order``, NULL lowest.

    All columns of ``df`` are kept, in their original order.  Rows equal in
    every order column and every other column are interchangeable, so exact
    repeats are harmless.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    # Order columns given by name are part of the row already, so each column is carried once.
    place = {c: f"_pick._k{i}" for i, c in reversed(list(enumerate(order))) if isinstance(c, str)}
    rest = [c for c in payload if c not in place]
    ordered = F.struct(
        *[_as_col(c).alias(f"_k{i}") for i, c in enumerate(order)],
        F.struct(*[F.col(c) for c in rest]).alias("_row") if rest else F.lit(0).alias("_row"),
    )
    agg = F.min(ordered) if smallest else F.max(ordered)
    picked = df.groupBy(*keys).agg(agg.alias("_pick"))
    return picked.select(*keys, *[F.col(place.get(c, f"_pick._row.{c}")).alias(c) for c in payload]).select(*df.columns)


def latest_collection(df: DataFrame, host_col: str = "host", ts_col: str = "collected_at") -> DataFrame:
    """Rows of each host's latest collection (greatest timestamp).

    The per-host maximum is a partially aggregated group-by with one row per
    host.  Up to ``BROADCAST_HOSTS`` hosts, which are counted first, it is
    broadcast, so the history is filtered where it is read and never
    shuffled.  Beyond that the rows are matched on ``(host, ts)``, a key whose
    groups are bounded by the size of one collection.
    """
    latest = df.groupBy(host_col).agg(F.max(ts_col).alias(ts_col))
    if latest.count() <= BROADCAST_HOSTS:
        latest = F.broadcast(latest)
    return df.join(latest, [host_col, ts_col], "left_semi")
