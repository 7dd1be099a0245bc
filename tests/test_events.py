"""Event cleaning, merging, as-of snapshots and sequence checks on hand-made events."""

from __future__ import annotations

import datetime as dt

from edgeloom.operators import events as ev

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


SCHEMA = "event_id bigint, src bigint, dst bigint, action string, event_time timestamp, received_at timestamp, client string"

# Made-up events for the test, with dirt: case and padding in actions, a redelivered copy,
# an unknown action, a null dst, equal event times and a late arrival.
EVENTS = [
    (1, 1, 2, "follow", at(0), at(0), "web"),
    (2, 1, 2, " UNFOLLOW", at(5), at(5), "ios"),
    (2, 1, 2, " UNFOLLOW", at(5), at(5), "ios"),
    (3, 1, 2, "Follow", at(5), at(6), None),
    (4, 3, 4, "unfollow\t", at(1), at(2), "web"),
    (5, 5, 6, "block", at(1), at(1), "web"),
    (6, 5, None, "follow", at(1), at(1), "api"),
    (7, 7, 8, "follow", at(2), at(2) + dt.timedelta(days=3), "import"),
    (8, 9, 9, "follow", at(3), at(3), "web"),
    (9, 7, 8, "unfollow", at(1), at(1), "web"),
]
SNAPSHOT = [(3, 4), (3, 4), (7, 8), (10, 11), (1, None)]


def frames(spark):
    events = spark.createDataFrame(EVENTS, SCHEMA)
    follows = spark.createDataFrame(SNAPSHOT, "src bigint, dst bigint")
    return follows, events


def test_clean_and_rejected(spark):
    _, events = frames(spark)
    clean = {r.event_id: r.action for r in ev.clean_events(events).collect()}
    assert clean == {1: "follow", 2: "unfollow", 3: "follow", 4: "unfollow", 7: "follow", 8: "follow", 9: "unfollow"}
    rejected = {r.event_id: (r.action, r.reason) for r in ev.rejected_events(events).collect()}
    assert rejected == {5: ("block", "bad_action"), 6: ("follow", "null_dst")}


def test_apply_is_latest_wins_and_idempotent(spark):
    follows, events = frames(spark)
    snap = ev.snapshot_pairs(follows)
    clean = ev.clean_events(events)
    merged = {tuple(r) for r in ev.apply_events(snap, clean).collect()}
    # (1,2): events 2 and 3 tie on time, 3 arrived later -> follow. (3,4) unfollowed.
    # (7,8): follow at t2 (late) beats unfollow at t1. (9,9) self-follow counts. (10,11) kept.
    assert merged == {(1, 2), (7, 8), (9, 9), (10, 11)}
    again = {tuple(r) for r in ev.apply_events(spark.createDataFrame(sorted(merged), "src bigint, dst bigint"), clean).collect()}
    assert again == merged


def test_as_of(spark):
    follows, events = frames(spark)
    before = {tuple(r) for r in ev.follows_as_of(follows, events, at(2)).collect()}
    # Before t2: (1,2) followed at t0; (3,4) unfollowed at t1; (7,8) unfollowed at t1.
    assert before == {(1, 2), (10, 11)}
    late = {tuple(r) for r in ev.follows_as_of(follows, events, at(10_000)).collect()}
    assert late == {tuple(r) for r in ev.apply_events(ev.snapshot_pairs(follows), ev.clean_events(events)).collect()}


def test_orphans_and_flips(spark):
    follows, events = frames(spark)
    orphans = {r.event_id: r.kind for r in ev.orphan_events(follows, events).collect()}
    # 7 follows (7,8) after it was unfollowed at t1 -> real change; event 1 follows an absent pair.
    assert orphans == {}
    flips = {(r.src, r.dst): (r.follows, r.unfollows, r.flips) for r in ev.flip_flop_pairs(events).collect()}
    assert flips == {(1, 2): (2, 1, 2), (7, 8): (1, 1, 1)}


def test_orphan_kinds(spark):
    follows = spark.createDataFrame([(1, 2)], "src bigint, dst bigint")
    events = spark.createDataFrame(
        [(1, 1, 2, "follow", at(0), at(0), None), (2, 3, 4, "unfollow", at(1), at(1), None),
         (3, 3, 4, "follow", at(2), at(2), None), (4, 3, 4, "follow", at(3), at(3), None)],
        SCHEMA,
    )
    kinds = {r.event_id: r.kind for r in ev.orphan_events(follows, events).collect()}
    assert kinds == {1: "follow_present", 2: "unfollow_absent", 4: "follow_present"}


def test_daily_and_late(spark):
    _, events = frames(spark)
    day = ev.daily_activity(events).collect()
    assert len(day) == 1
    r = day[0]
    assert (r.follows, r.unfollows, r.net, r.acting_accounts) == (4, 3, 1, 4)
    late = ev.late_by_day(events).collect()[0]
    assert (late.events, late.late_events, late.max_delay_seconds) == (7, 1, 3 * 86400)
    lags = {r.client: r.num_events for r in ev.lag_quantiles(events).collect()}
    assert lags == {"web": 4, "ios": 1, "unknown": 1, "import": 1}
