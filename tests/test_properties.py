"""Properties: a replay changes nothing, results do not depend on partitioning, caps hold."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import oracle
from reelpulse.plans import community, ingest, logs, marts
from reelpulse.sources.tables import Tables


def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_replayed_messages_change_nothing(spark):
    msgs = Tables(spark, folder()).event_messages
    once = ingest.dedup_events(ingest.decode_events(msgs))
    twice = ingest.dedup_events(ingest.decode_events(msgs.unionByName(msgs).repartition(13)))
    assert oracle.diff_frames(twice, once) is None


def test_change_log_results_ignore_partitioning_and_repeats(spark):
    changes = Tables(spark, folder()).content_changes
    shuffled = changes.unionByName(changes).repartition(17, "change_id")
    for op in (community.apply_ratings, community.apply_bookmarks, community.apply_reviews):
        assert oracle.diff_frames(op(shuffled), op(changes)) is None, op.__name__


def test_marts_ignore_partitioning(spark):
    events = Tables(spark, folder()).user_events
    spread = events.repartition(29)
    assert oracle.diff_frames(marts.film_watch_hourly(spread), marts.film_watch_hourly(events)) is None
    assert oracle.diff_frames(marts.user_activity(spread), marts.user_activity(events)) is None


def test_rate_flags_ignore_repeated_lines(spark):
    lines = Tables(spark, folder()).container_logs
    again = lines.unionByName(lines.filter(F.col("log_offset") % 3 == 0))
    assert oracle.diff_frames(logs.flag_rate_limited(logs.parse_access_logs(again)),
                              logs.flag_rate_limited(logs.parse_access_logs(lines))) is None


T0 = datetime(2026, 9, 1)
change = st.tuples(st.sampled_from(["u1", "u2"]), st.sampled_from(["f1", "f2"]),
                   st.sampled_from(["put", "delete", "add"]), st.sampled_from([0, 5, 10, 11, -1, None]),
                   st.integers(0, 5))


def fold(rows, set_op):
    """Plain fold of set/delete changes per key in (time, id) order."""
    state = {}
    for cid, (u, f, op, score, minute) in sorted(enumerate(rows), key=lambda r: (r[1][4], r[0])):
        t = T0 + timedelta(minutes=minute)
        key = (u, f)
        if op == "delete":
            state.pop(key, None)
        elif op == set_op:
            if set_op == "put" and (score is None or not 0 <= score <= 10):
                continue
            if set_op == "add" and key in state:
                continue
            created = state[key][1] if key in state else t
            state[key] = (score, created, t)
    return state


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=1, max_size=12))
def test_generated_change_logs_match_a_fold(spark, rows):
    entity = {"put": "rating", "add": "bookmark"}
    data = [(i, T0 + timedelta(minutes=m), entity["put" if op != "add" else "add"] if op != "delete" else e, op, u, f,
             None, s)
            for e in ("rating", "bookmark") for i, (u, f, op, s, m) in enumerate(rows)]
    df = spark.createDataFrame(data, "change_id long, changed_at timestamp, entity string, op string, user_id string, "
                                     "film_id string, review_id string, score short")
    ratings = {(r.user_id, r.film_id): (r.score, r.created_at, r.updated_at)
               for r in community.apply_ratings(df).collect()}
    assert ratings == fold([r for r in rows if r[2] != "add"], "put")
    marks = {(r.user_id, r.film_id): r.created_at for r in community.apply_bookmarks(df).collect()}
    assert marks == {k: v[1] for k, v in fold([r for r in rows if r[2] != "put"], "add").items()}
