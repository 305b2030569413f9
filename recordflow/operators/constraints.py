"""Key constraints of the photo-sharing tables, enforced as batch jobs.

``users``, ``photos`` (user_id -> users.id) and ``comments`` (user_id ->
users.id, photo_id -> photos.id) declare serial keys, length limits and
cascading foreign keys.  Each constraint is a DataFrame job: duplicates and
NULLs by aggregation, dangling references by anti joins, cascades by semi and
anti joins in dependency order.  NULL references never match and never
cascade.  Photo owners and commented photos are heavily skewed, so per-key
counts are aggregated before joins, and row-level joins lean on adaptive
skew-join splitting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.ids import gapless_ids

# Declared VARCHAR limits of the photo-sharing tables, in characters.
VARCHAR_LIMITS = {("users", "username"): 50, ("photos", "url"): 200, ("comments", "contents"): 240}


def table_select(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The whole table, or the chosen columns in the given order; nothing filtered or sorted."""
    return df if not columns else df.select(*columns)


def insert_with_serial(
    target: DataFrame, rows: DataFrame, id_col: str = "id", order_by: Sequence[str] = ("EID",)
) -> DataFrame:
    """``target`` plus ``rows`` numbered ``max(id) + 1, max(id) + 2, ...`` by ``order_by``.

    ``rows`` must carry the target's columns except the id (plus the order
    columns).  The largest existing id is a single scalar; numbering is
    distributed (see ``recordflow.functions.ids``).
    """
    top = target.agg(F.max(id_col)).first()[0]
    start = int(top) if top is not None else 0
    numbered = gapless_ids(rows, list(order_by), start, id_col)
    return target.unionByName(numbered.select(*target.columns))


def admins_as_users(admins: DataFrame) -> DataFrame:
    """Admins shaped as new app users: username from Name, created_at from updated_on."""
    return admins.select("EID", F.col("Name").alias("username"), F.col("updated_on").alias("created_at"))


def primary_key_check(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Duplicated key values (``duplicate``) and NULL keys (``null``), with row counts.

    ``key`` is one column or several; a key with any NULL part is a NULL key,
    reported once per distinct value.  One partially aggregated count per
    key value serves both findings.
    """
    keys = [key] if isinstance(key, str) else list(key)
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    problem = F.when(has_null, F.lit("null")).otherwise(F.lit("duplicate"))
    return g.where(has_null | (F.col("n_rows") > 1)).select(*keys, problem.alias("problem"), "n_rows")


def foreign_key_check(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no ``parent.pk``."""
    keys = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull())
    return child.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")


def comment_key_check(comments: DataFrame, users: DataFrame, photos: DataFrame) -> DataFrame:
    """One row per comment and broken reference: ``(id, fk_column, value)``."""
    c = comments.select("id", "user_id", "photo_id")
    bad_user = foreign_key_check(c, users, "user_id", "id").select(
        "id", F.lit("user_id").alias("fk_column"), F.col("user_id").alias("value")
    )
    bad_photo = foreign_key_check(c, photos, "photo_id", "id").select(
        "id", F.lit("photo_id").alias("fk_column"), F.col("photo_id").alias("value")
    )
    return bad_user.unionByName(bad_photo)


def char_length_without_trailing_spaces(col: Column) -> Column:
    """Characters (code points) after dropping trailing U+0020 spaces only."""
    return F.char_length(F.regexp_replace(col, r" +\z", ""))


def varchar_length_check(tables: Mapping[str, DataFrame], limits: Mapping[tuple[str, str], int] | None = None,
                         key: str = "id") -> DataFrame:
    """Values longer than their declared limit: ``(table_name, id, column, length)``."""
    limits = VARCHAR_LIMITS if limits is None else limits
    parts = []
    for (table, column), n in limits.items():
        if table not in tables:
            continue
        length = char_length_without_trailing_spaces(F.col(column)).cast("int")
        parts.append(
            tables[table].select(
                F.lit(table).alias("table_name"), F.col(key).alias("id"), F.lit(column).alias("column"),
                length.alias("length"),
            ).where(F.col("length") > n)
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class ForeignKey:
    """``child.column`` references ``parent.key`` and cascades on delete."""

    child: str
    column: str
    parent: str
    key: str = "id"


# Cascading foreign keys of the photo-sharing tables.
PHOTO_APP_KEYS = (
    ForeignKey("photos", "user_id", "users"),
    ForeignKey("comments", "user_id", "users"),
    ForeignKey("comments", "photo_id", "photos"),
)


def cascade_removal(tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey], root: str,
                    removed: Column, order: Sequence[str]) -> dict[str, DataFrame]:
    """Every table with a boolean ``_gone``: removed directly (``root``) or through a removed parent.

    ``order`` lists the tables parents first.  Each table meets the
    distinct removed keys of each parent in a left join, so a row reached
    by several paths is flagged once and no row is multiplied.  NULL and
    dangling references never match, so they never cascade.
    """
    flagged: dict[str, DataFrame] = {}
    for name in order:
        df = tables[name]
        gone = F.coalesce(removed, F.lit(False)) if name == root else F.lit(False)
        for i, fk in enumerate(k for k in foreign_keys if k.child == name and k.parent in flagged):
            keys = (
                flagged[fk.parent].where("_gone").select(F.col(fk.key).alias(f"_k{i}")).distinct()
                .withColumn(f"_g{i}", F.lit(True))
            )
            df = df.join(keys, df[fk.column] == keys[f"_k{i}"], "left").drop(f"_k{i}")
            gone = gone | F.coalesce(F.col(f"_g{i}"), F.lit(False))
        flagged[name] = df.withColumn("_gone", gone).select(*tables[name].columns, "_gone")
    return flagged


def removal_report(flagged: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, n_before, n_removed, n_after)`` per flagged table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_before"), F.count_if("_gone").alias("n_removed")).select(
            F.lit(name).alias("table_name"), "n_before", "n_removed", (F.col("n_before") - F.col("n_removed")).alias("n_after")
        )
        for name, df in flagged.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_delete(
    users: DataFrame, photos: DataFrame, comments: DataFrame, removed: Column
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Remove the users matching ``removed`` and everything depending on them.

    Returns ``(surviving users, surviving photos, surviving comments,
    summary)`` where the summary has ``(table_name, n_before, n_removed,
    n_after)``.  A comment goes when its author or its photo goes, once.
    """
    tables = {"users": users, "photos": photos, "comments": comments}
    flagged = cascade_removal(tables, PHOTO_APP_KEYS, "users", removed, ["users", "photos", "comments"])
    survivors = [flagged[t].where(~F.col("_gone")).select(*tables[t].columns) for t in ("users", "photos", "comments")]
    return (*survivors, removal_report(flagged))


def user_activity_summary(users: DataFrame, photos: DataFrame, comments: DataFrame) -> DataFrame:
    """Per user: photos posted, comments written, comments received on their photos.

    Comments are counted per photo before meeting the photo table, so a
    heavily commented photo is one row in that join.
    """
    n_photos = photos.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("n_photos"))
    written = comments.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("n_comments_written"))
    per_photo = comments.where(F.col("photo_id").isNotNull()).groupBy("photo_id").agg(F.count(F.lit(1)).alias("_n"))
    owners = photos.select(F.col("id").alias("photo_id"), "user_id").where(F.col("user_id").isNotNull())
    received = (
        per_photo.join(owners, "photo_id")
        .groupBy(F.col("user_id").alias("id"))
        .agg(F.sum("_n").alias("n_comments_received"))
    )
    j = users.select("id", "username")
    for part in (n_photos, written, received):
        j = j.join(part, "id", "left")
    return j.select(
        "id", "username",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_photos", "n_comments_written", "n_comments_received")],
    )
