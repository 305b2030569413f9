"""Reboots of a fleet's hosts: the outage around each, and what uptime and log say about them.

Reboots, shutdowns and snapshots are few per host, so each host's own make
one timeline.  Error records are many and one host may write most of them:
they are counted on timelines cut by host and hour, next to the few moments
that ask for a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.fleet import error_records, load_average, uptime_minutes

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts)


def reboots(logs: DataFrame) -> DataFrame:
    """``host``, ``rebooted_at`` and ``down_at``, once per host and time of a logged reboot.

    ``down_at`` is the latest logged shutdown after the host's previous reboot
    and not after this one; NULL where the host went down without a record.
    """
    events = logs.where(F.col("kind").isin("reboot", "shutdown")).select("host", "ts", (F.col("kind") == "reboot").alias("up")).distinct()
    # A shutdown at the very time of a reboot comes before it.
    timeline = Window.partitionBy("host").orderBy("ts", "up")
    earlier = timeline.rowsBetween(Window.unboundedPreceding, -1)
    down = F.max(F.when(~F.col("up"), F.col("ts"))).over(earlier)
    previous = F.max(F.when(F.col("up"), F.col("ts"))).over(earlier)
    return events.select("*", down.alias("down"), previous.alias("previous")).where("up").select(
        "host", F.col("ts").alias("rebooted_at"),
        F.when(F.col("previous").isNull() | (F.col("down") > F.col("previous")), F.col("down")).alias("down_at"))


def unfinished_outages(logs: DataFrame) -> DataFrame:
    """``host`` and ``down_at`` of hosts that logged a shutdown after their last reboot: the latest such shutdown."""
    last = logs.where(F.col("kind").isin("reboot", "shutdown")).groupBy("host").agg(
        F.max(F.when(F.col("kind") == "shutdown", F.col("ts"))).alias("down_at"), F.max(F.when(F.col("kind") == "reboot", F.col("ts"))).alias("up_at"))
    return last.where(F.col("down_at").isNotNull() & (F.col("up_at").isNull() | (F.col("down_at") > F.col("up_at")))).select("host", "down_at")


def fleet_availability(logs: DataFrame) -> DataFrame:
    """Per host and calendar month: reboots, minutes down and the share of time up.

    The months are those between the first and last record of the whole fleet,
    also where a host has no record.  An outage lasts from a logged shutdown to
    the next reboot, or to the end of the records, and is split where a month ends.
    """
    period = logs.agg(F.min("ts").alias("begins"), F.max("ts").alias("ends"))
    first_day = F.date_trunc("month", F.col("begins")).cast("date")
    months = logs.select("host").distinct().join(F.broadcast(period), F.col("ends").isNotNull()).select(  # one row on the right
        "host", "begins", "ends", F.explode(F.sequence(first_day, F.col("ends").cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))

    boots = reboots(logs)
    outages = boots.where(F.col("down_at").isNotNull()).select("host", "down_at", F.col("rebooted_at").alias("up_at")).unionByName(
        unfinished_outages(logs).join(F.broadcast(period), F.col("ends").isNotNull()).select("host", "down_at", F.col("ends").alias("up_at")))

    def minutes(begin: Column, end: Column) -> Column:
        return F.timestamp_diff("MICROSECOND", begin, end) / F.lit(6e7)

    month_begins = F.col("month").cast("timestamp_ntz")
    month_ends = F.add_months("month", 1).cast("timestamp_ntz")
    split = outages.withColumn("month", F.explode(F.sequence(
        F.date_trunc("month", F.col("down_at")).cast("date"), F.col("up_at").cast("date"), F.expr("INTERVAL 1 MONTH"))))
    down = split.select("host", "month", minutes(F.greatest("down_at", month_begins), F.least("up_at", month_ends)).alias("down"))
    restarts = boots.select("host", F.date_trunc("month", "rebooted_at").cast("date").alias("month"), F.lit(1).alias("reboot"))
    found = down.unionByName(restarts, allowMissingColumns=True).groupBy("host", "month").agg(F.sum("down").alias("down"), F.sum("reboot").alias("n"))
    length = minutes(F.greatest("begins", month_begins), F.least("ends", month_ends))
    down_minutes = F.coalesce("down", F.lit(0.0))
    return months.join(found, ["host", "month"], "left").select(
        "host", "month", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_reboots"), down_minutes.alias("down_minutes"),
        F.when(length > 0, 100 - 100 * down_minutes / length).alias("availability_pct"))


def errors_before(logs: DataFrame, moments: DataFrame, minutes: int) -> DataFrame:
    """``moments`` (``host``, ``moment``, distinct) that have error records in the ``minutes`` before them, with ``n_errors``.

    The span begins inclusive and ends exclusive.  Time is cut into buckets as
    long as the span, so a span touches two of them: it takes the records
    before the moment in its own bucket, and in the one before those from the
    same place on.  Both counts are running counts within one host and bucket.
    """
    span = minutes * 60_000_000
    at = _micros(F.col("moment"))
    ends = F.array(
        F.struct(at.alias("t"), F.lit(1).alias("side")),  # records before t count
        F.struct((at - span).alias("t"), F.lit(-1).alias("side")))  # records from t on count
    marks = moments.select("host", "moment", F.inline(ends)).withColumn("bucket", F.floor(F.col("t") / F.lit(span)))
    errors = error_records(logs).withColumn("t", _micros(F.col("ts"))).withColumn("bucket", F.floor(F.col("t") / F.lit(span)))
    # Only records near a moment are compared with each other and counted.
    near = errors.join(marks.select("host", "bucket").distinct(), ["host", "bucket"], "left_semi").distinct()
    counted = near.groupBy("host", "bucket", "t").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("host", "bucket")
    # At equal times the moments come first.
    before = whole.orderBy("t", F.col("n").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = counted.unionByName(marks, allowMissingColumns=True).select(
        "host", "moment", "side", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("passed"), F.coalesce(F.sum("n").over(whole), F.lit(0)).alias("total"))
    part = F.when(F.col("side") == 1, F.col("passed")).otherwise(F.col("total") - F.col("passed"))
    return line.where(F.col("side").isNotNull()).groupBy("host", "moment").agg(F.sum(part).alias("n_errors")).where("n_errors > 0")


def last_snapshots(snaps: DataFrame, moments: DataFrame) -> DataFrame:
    """For each of ``moments`` (``host``, ``moment``): the time and first load average of the host's last snapshot not after it."""
    seen = snaps.select("host", F.col("collected_at").alias("moment"),
                        F.struct(F.col("collected_at").alias("last_seen_at"), load_average(F.col("uptime"), 1).alias("load_1")).alias("seen"))
    timeline = Window.partitionBy("host").orderBy("moment", F.col("seen").asc_nulls_last())
    last = F.last("seen", ignorenulls=True).over(timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = seen.unionByName(moments.select("host", "moment"), allowMissingColumns=True).withColumn("last", last)
    return both.where(F.col("seen").isNull()).select("host", "moment", "last.last_seen_at", "last.load_1")


def host_outage_report(logs: DataFrame, snaps: DataFrame, minutes: int = 60) -> DataFrame:
    """One row per reboot: when the host went down, for how long, and its errors and load before that.

    Where no shutdown was logged the host counts as failing at the reboot itself.
    """
    found = reboots(logs).withColumn("moment", F.coalesce("down_at", "rebooted_at"))
    moments = found.select("host", "moment").distinct()
    down = F.timestamp_diff("MICROSECOND", F.col("down_at"), F.col("rebooted_at")).cast("double") / 6e7
    joined = found.join(errors_before(logs, moments, minutes), ["host", "moment"], "left").join(last_snapshots(snaps, moments), ["host", "moment"], "left")
    return joined.select(
        "host", "rebooted_at", "down_at", down.alias("outage_minutes"), F.coalesce("n_errors", F.lit(0)).alias("n_errors"), "last_seen_at", "load_1")


def uptime_reboot_mismatch(snaps: DataFrame, logs: DataFrame) -> DataFrame:
    """Times between two snapshots of a host in which its uptime fell or its log has a reboot.

    Uptime that fell shows a reboot; ``mismatch`` marks the rows where only
    one of the two does.  Snapshots and reboots of a host form one timeline,
    on which reboots are counted up to and including each snapshot's time.
    Snapshots without a readable uptime are left out.
    """
    seen = snaps.select("host", F.col("collected_at").alias("ts"), uptime_minutes(F.col("uptime")).alias("up")).where(
        F.col("up").isNotNull()).groupBy("host", "ts").agg(F.min("up").alias("up"))
    boots = logs.where(F.col("kind") == "reboot").distinct().groupBy("host", "ts").agg(F.count(F.lit(1)).alias("n"))
    timeline = Window.partitionBy("host").orderBy("ts", F.col("up").asc_nulls_first())
    counted = seen.unionByName(boots, allowMissingColumns=True).withColumn(
        "logged", F.coalesce(F.sum("n").over(timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0)))
    by_time = Window.partitionBy("host").orderBy("ts")
    fell, logged = F.col("uptime_fell"), F.col("n_logged_reboots") > 0
    pairs = counted.where(F.col("up").isNotNull()).select(
        "host", F.lag("ts").over(by_time).alias("previous_at"), F.col("ts").alias("collected_at"),
        F.lag("up").over(by_time).alias("previous_uptime_minutes"), F.col("up").alias("uptime_minutes"),
        (F.col("up") < F.lag("up").over(by_time)).alias("uptime_fell"),
        (F.col("logged") - F.lag("logged").over(by_time)).alias("n_logged_reboots"))
    return pairs.where(F.col("previous_at").isNotNull() & (fell | logged)).withColumn("mismatch", fell != logged)
