"""Follow and unfollow events: cleaning, merging into the graph, and monitoring.

An event is clean when its ``dst`` is set and its action, with surrounding spaces, tabs and
carriage returns removed and lower-cased, is ``follow`` or ``unfollow``. Rows with the same
``event_id`` are redelivered copies and count once. Events are ordered per pair by
``event_time``, then ``received_at``, then ``event_id``; how late an event arrived never
changes that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.functions.ids import strip_ws

FOLLOW = "follow"
UNFOLLOW = "unfollow"
EVENT_COLUMNS = ["event_id", "src", "dst", "action", "event_time", "received_at", "client"]

REASON_BAD_ACTION = "bad_action"
REASON_NULL_DST = "null_dst"


def normalized_action(action: Column) -> Column:
    """The action trimmed of white space and lower-cased."""
    return F.lower(strip_ws(action))


def rejection_reason(df: DataFrame) -> Column:
    """Why an event row cannot be used (null when it can); the action is checked first."""
    act = normalized_action(F.col("action"))
    return (
        F.when(~act.isin(FOLLOW, UNFOLLOW) | act.isNull(), F.lit(REASON_BAD_ACTION))
        .when(F.col("dst").isNull(), F.lit(REASON_NULL_DST))
    )


def clean_events(events: DataFrame) -> DataFrame:
    """One row per usable event: normalized action, copies removed, columns in fixed order.

    Copies of an event are identical rows, so the filter runs before the de-duplication:
    it reaches the Parquet scan and shrinks the shuffle.
    """
    # The same test as a null rejection reason, written as plain predicates so Catalyst can
    # push ``dst IS NOT NULL`` into the scan.
    usable = events.where(
        F.col("dst").isNotNull() & normalized_action(F.col("action")).isin(FOLLOW, UNFOLLOW)
    )
    return usable.dropDuplicates(["event_id"]).select(
        "event_id", "src", "dst",
        normalized_action(F.col("action")).alias("action"),
        "event_time", "received_at", "client",
    )


def rejected_events(events: DataFrame) -> DataFrame:
    """``event_id, src, action, reason`` for each event that gives no clean event."""
    bad = events.where(rejection_reason(events).isNotNull())
    return bad.dropDuplicates(["event_id"]).select(
        "event_id", "src", "action", rejection_reason(bad).alias("reason")
    )


def _order_key() -> Column:
    return F.struct("event_time", "received_at", "event_id", "action")


def latest_per_pair(clean: DataFrame) -> DataFrame:
    """``src, dst, action``: the deciding (latest) event of each pair.

    ``max`` over a struct is an ordinary partial aggregate, so a pair with many events is
    combined on the map side.
    """
    return clean.groupBy("src", "dst").agg(F.max(_order_key()).alias("_last")).select(
        "src", "dst", F.col("_last.action").alias("action")
    )


def apply_events(snapshot_pairs: DataFrame, clean: DataFrame) -> DataFrame:
    """The follow pairs after the events: each pair's latest event decides, others stay.

    ``snapshot_pairs`` are distinct ``src, dst``. Both sides are keyed on the pair, so the
    merge is one co-partitioned full outer join.
    """
    decided = latest_per_pair(clean)
    s = snapshot_pairs.select("src", "dst", F.lit(True).alias("_present"))
    merged = s.join(decided, ["src", "dst"], "full")
    keep = F.when(F.col("action").isNotNull(), F.col("action") == FOLLOW).otherwise(
        F.col("_present")
    )
    return merged.where(keep).select("src", "dst")


def snapshot_pairs(follows: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` of the follows rows with a ``dst``."""
    return follows.where(F.col("dst").isNotNull()).select("src", "dst").distinct()


def follows_as_of(follows: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """The follow pairs as they stood just before ``as_of`` (a timestamp)."""
    clean = clean_events(events).where(F.col("event_time") < F.lit(as_of).cast("timestamp"))
    return apply_events(snapshot_pairs(follows), clean)


def _sequenced(clean: DataFrame) -> DataFrame:
    w = Window.partitionBy("src", "dst").orderBy("event_time", "received_at", "event_id")
    return clean.withColumn("_prev", F.lag("action").over(w))


def orphan_events(follows: DataFrame, events: DataFrame) -> DataFrame:
    """Events that change nothing: unfollows of absent pairs and follows of present ones."""
    clean = clean_events(events)
    known = snapshot_pairs(follows).select("src", "dst", F.lit(True).alias("_in_snapshot"))
    seq = _sequenced(clean).join(known, ["src", "dst"], "left")
    present_before = F.when(F.col("_prev").isNotNull(), F.col("_prev") == FOLLOW).otherwise(
        F.coalesce(F.col("_in_snapshot"), F.lit(False))
    )
    kind = (
        F.when((F.col("action") == UNFOLLOW) & ~present_before, F.lit("unfollow_absent"))
        .when((F.col("action") == FOLLOW) & present_before, F.lit("follow_present"))
    )
    return seq.select("event_id", "src", "dst", "event_time", kind.alias("kind")).where(
        F.col("kind").isNotNull()
    )


def flip_flop_pairs(events: DataFrame) -> DataFrame:
    """Pairs with two or more events: action counts, flips between them, first and last time."""
    seq = _sequenced(clean_events(events))
    flip = F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("action")), 1).otherwise(0)
    return (
        seq.groupBy("src", "dst")
        .agg(
            F.count(F.when(F.col("action") == FOLLOW, 1)).cast("bigint").alias("follows"),
            F.count(F.when(F.col("action") == UNFOLLOW, 1)).cast("bigint").alias("unfollows"),
            F.sum(flip).cast("bigint").alias("flips"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") >= 2)
        .drop("_n")
    )


DAY_MICROS, HOUR_MICROS = 86_400_000_000, 3_600_000_000


def utc_day(time: str) -> Column:
    """UTC calendar day of a timestamp column, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(time) / DAY_MICROS).cast("int"))


def utc_hour(time: str) -> Column:
    """Start of a timestamp column's UTC hour."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def delay_micros(clean: DataFrame) -> Column:
    """``received_at - event_time`` in microseconds."""
    return F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("event_time"))


def daily_activity(events: DataFrame) -> DataFrame:
    """Per UTC day of ``event_time``: follows, unfollows, net, and distinct acting accounts."""
    clean = clean_events(events)
    day = utc_day("event_time")
    return (
        clean.groupBy(day.alias("day"))
        .agg(
            F.count(F.when(F.col("action") == FOLLOW, 1)).cast("bigint").alias("follows"),
            F.count(F.when(F.col("action") == UNFOLLOW, 1)).cast("bigint").alias("unfollows"),
            F.count_distinct("src").cast("bigint").alias("acting_accounts"),
        )
        .select("day", "follows", "unfollows",
                (F.col("follows") - F.col("unfollows")).alias("net"), "acting_accounts")
    )


LATE_AFTER_MICROS = 2 * 3600 * 1_000_000


def late_by_day(events: DataFrame, late_after_micros: int = LATE_AFTER_MICROS) -> DataFrame:
    """Per UTC day of ``event_time``: events, late events, and the worst delay in whole seconds."""
    clean = clean_events(events)
    delay = delay_micros(clean)
    return clean.groupBy(utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count(F.when(delay > late_after_micros, 1)).cast("bigint").alias("late_events"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def lag_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per client (null as ``unknown``): exact event count and approximate delay quantiles.

    ``percentile_approx`` keeps a bounded sketch per group, so a client holding most events
    costs no more memory than any other; ``accuracy`` bounds the rank error by 1/accuracy.
    """
    clean = clean_events(events)
    seconds = delay_micros(clean) / F.lit(1_000_000.0)
    qs = F.percentile_approx(seconds, [0.5, 0.9, 0.99], accuracy)
    return (
        clean.groupBy(F.coalesce("client", F.lit("unknown")).alias("client"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("num_events"), qs.alias("_q"))
        .select("client", "num_events",
                F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )
