"""Jobs over the follow event log: merging it into the graph, and monitoring it.

The merge keeps, per pair, the latest clean event (by event time, then arrival, then id):
``follow`` makes the pair present, ``unfollow`` absent; pairs without events keep their
snapshot state. Applying the same events again changes nothing, because the latest event
of a pair is the same however often it is seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeloom.operators import degrees as deg
from edgeloom.operators import events as ev
from edgeloom.sources.tables import follow_events, follows
from edgeloom.storage import new_work_dir, publish, read_current, small_tasks, write_table

AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)

# Reference SQL (DuckDB) for the clean events, shared by the event checks.
CLEAN_EVENTS_SQL = """
SELECT event_id, src, dst, lower(trim(action, ' \t\r')) AS action, event_time, received_at, client
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM follow_events)
WHERE rn = 1 AND dst IS NOT NULL AND lower(trim(action, ' \t\r')) IN ('follow', 'unfollow')
"""

APPLY_EVENTS_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
last AS (SELECT src, dst, arg_max(action, (event_time, received_at, event_id)) AS action
         FROM c GROUP BY src, dst),
snap AS (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL)
SELECT src, dst FROM last WHERE action = 'follow'
UNION
SELECT s.src, s.dst FROM snap s LEFT JOIN last l ON s.src = l.src AND s.dst = l.dst WHERE l.action IS NULL
"""

DAILY_ACTIVITY_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL})
SELECT CAST(event_time AS DATE) AS day,
       CAST(count(*) FILTER (WHERE action = 'follow') AS BIGINT) AS follows,
       CAST(count(*) FILTER (WHERE action = 'unfollow') AS BIGINT) AS unfollows,
       CAST(count(*) FILTER (WHERE action = 'follow') - count(*) FILTER (WHERE action = 'unfollow') AS BIGINT) AS net,
       CAST(count(DISTINCT src) AS BIGINT) AS acting_accounts
FROM c GROUP BY 1
"""

FOLLOWS_AS_OF_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_EVENTS_SQL}) WHERE event_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
last AS (SELECT src, dst, arg_max(action, (event_time, received_at, event_id)) AS action
         FROM c GROUP BY src, dst),
snap AS (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL)
SELECT src, dst FROM last WHERE action = 'follow'
UNION
SELECT s.src, s.dst FROM snap s LEFT JOIN last l ON s.src = l.src AND s.dst = l.dst WHERE l.action IS NULL
"""

CURRENT_DEGREES_SQL = f"""
WITH e AS ({APPLY_EVENTS_SQL})
SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree
FROM (SELECT dst AS id, 1 AS i, 0 AS o FROM e UNION ALL SELECT src, 0, 1 FROM e) GROUP BY id
"""

TOP_FOLLOWER_GAINS_SQL = f"""
WITH a AS ({APPLY_EVENTS_SQL}),
b AS (SELECT dst AS id, count(*) AS n FROM (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL) GROUP BY dst),
f AS (SELECT dst AS id, count(*) AS n FROM a GROUP BY dst),
g AS (SELECT coalesce(b.id, f.id) AS id, CAST(coalesce(b.n, 0) AS BIGINT) AS before,
             CAST(coalesce(f.n, 0) AS BIGINT) AS after FROM b FULL OUTER JOIN f ON b.id = f.id)
SELECT CAST(row_number() OVER (ORDER BY after - before DESC, id) AS BIGINT) AS rank, id, before, after,
       after - before AS gain
FROM g ORDER BY after - before DESC, id LIMIT 100
"""

LATE_BY_DAY_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL})
SELECT CAST(event_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 7200000000) AS BIGINT) AS late_events,
       CAST(floor(max(epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM c GROUP BY 1
"""

FLIP_FLOP_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
s AS (SELECT *, lag(action) OVER (PARTITION BY src, dst ORDER BY event_time, received_at, event_id) AS prev FROM c)
SELECT src, dst, CAST(count(*) FILTER (WHERE action = 'follow') AS BIGINT) AS follows,
       CAST(count(*) FILTER (WHERE action = 'unfollow') AS BIGINT) AS unfollows,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> action) AS BIGINT) AS flips,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM s GROUP BY src, dst HAVING count(*) >= 2
"""

ORPHAN_EVENTS_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
snap AS (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL),
s AS (SELECT c.*, lag(action) OVER (PARTITION BY c.src, c.dst ORDER BY event_time, received_at, event_id) AS prev,
             (snap.src IS NOT NULL) AS in_snap
      FROM c LEFT JOIN snap ON c.src = snap.src AND c.dst = snap.dst),
p AS (SELECT *, CASE WHEN prev IS NOT NULL THEN prev = 'follow' ELSE in_snap END AS present FROM s)
SELECT event_id, src, dst, event_time,
       CASE WHEN action = 'unfollow' THEN 'unfollow_absent' ELSE 'follow_present' END AS kind
FROM p WHERE (action = 'unfollow' AND NOT present) OR (action = 'follow' AND present)
"""

HOT_HOURLY_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL})
SELECT dst, date_trunc('hour', event_time) AS window_start,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) <= 7200000000) AS BIGINT) AS follows,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 7200000000) AS BIGINT) AS late
FROM c WHERE action = 'follow' AND dst IN (3, 57, 118, 206, 311) GROUP BY 1, 2
"""

REJECTED_EVENTS_SQL = """
SELECT event_id, src, action,
       CASE WHEN lower(trim(action, ' \t\r')) NOT IN ('follow', 'unfollow') THEN 'bad_action' ELSE 'null_dst' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM follow_events)
WHERE rn = 1 AND (dst IS NULL OR lower(trim(action, ' \t\r')) NOT IN ('follow', 'unfollow'))
"""


def clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean events of the log."""
    return ev.clean_events(follow_events(spark, root))


def current_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The follow pairs after every event."""
    return ev.apply_events(ev.snapshot_pairs(follows(spark, root)), clean(spark, root))


def apply_follow_events(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the events into the graph; writes the new edge table and the ignored events.

    The merged pairs become the next version of the edge table ``out_dir/follows``, and the next
    run starts from it; the first run starts from the snapshot. Events that are merged again change
    nothing. The ignored events go to ``out_dir/rejects`` with their reason.
    """
    out_dir = out_dir or new_work_dir(spark, "apply-events")
    ev.rejected_events(follow_events(spark, root)).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    stored = read_current(spark, f"{out_dir}/follows")
    before = ev.snapshot_pairs(follows(spark, root)) if stored is None else stored
    return publish(ev.apply_events(before, clean(spark, root)), f"{out_dir}/follows")


def follows_as_of(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The follow pairs as they stood just before ``as_of``."""
    return ev.follows_as_of(follows(spark, root), follow_events(spark, root), as_of)


def top_follower_gains(spark: SparkSession, root: str) -> DataFrame:
    """The 100 accounts whose distinct follower count grew most through the events."""
    before = deg.in_degrees(ev.snapshot_pairs(follows(spark, root))).withColumnRenamed("in_degree", "before")
    after = deg.in_degrees(current_pairs(spark, root)).withColumnRenamed("in_degree", "after")
    both = before.join(after, "id", "full").select(
        "id",
        F.coalesce("before", F.lit(0)).cast("bigint").alias("before"),
        F.coalesce("after", F.lit(0)).cast("bigint").alias("after"),
    ).withColumn("gain", F.col("after") - F.col("before"))
    with small_tasks(follows(spark, root), follow_events(spark, root)):
        top = write_table(both.orderBy(F.desc("gain"), F.asc("id")).limit(100), f"{new_work_dir(spark, 'top-gains')}/top")
    rank = F.row_number().over(Window.orderBy(F.desc("gain"), F.asc("id")))
    return top.select(rank.cast("bigint").alias("rank"), "id", "before", "after", "gain")


def current_degree_table(spark: SparkSession, root: str) -> DataFrame:
    """Follower and following counts per account after all events."""
    return deg.degree_table(current_pairs(spark, root))


def daily_follow_activity(spark: SparkSession, root: str) -> DataFrame:
    """Follows, unfollows, net and acting accounts per day of event time."""
    return ev.daily_activity(follow_events(spark, root))


def late_events_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day: events, those more than two hours late, and the worst delay in seconds."""
    return ev.late_by_day(follow_events(spark, root))


def flip_flop_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs that follow and unfollow repeatedly."""
    return ev.flip_flop_pairs(follow_events(spark, root))


def orphan_follow_events(spark: SparkSession, root: str) -> DataFrame:
    """Events that change nothing given the snapshot and the earlier events."""
    return ev.orphan_events(follows(spark, root), follow_events(spark, root))


def rejected_follow_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event that cannot be used, with the reason."""
    return ev.rejected_events(follow_events(spark, root))


def event_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per client: event count and approximate delivery delay quantiles."""
    return ev.lag_quantiles(follow_events(spark, root))
