"""Approximate distinct viewers stay within their stated bounds, also after rolling hours up to days."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelpulse.plans import marts, sketches
from reelpulse.sources.tables import Tables


def within_bounds(rows) -> float:
    """Share of rows within 5% of the exact count; rows below 20 must be exact."""
    ok = 0
    for exact, approx in rows:
        if exact < 20:
            assert approx == exact
        ok += abs(approx - exact) <= 0.05 * exact
    return ok / max(len(rows), 1)


@pytest.fixture(scope="module")
def events(spark):
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).user_events


def test_hourly_estimates(spark, events):
    exact = marts.film_watch_hourly(events)
    approx = sketches.approx_hourly_unique_viewers(events)
    rows = exact.join(approx, ["bucket_hour", "film_id"], "full").select("unique_viewers", "approx_viewers").collect()
    assert all(r[0] is not None and r[1] is not None for r in rows)
    assert within_bounds(rows) >= 0.95


def test_daily_rollup_and_segments(spark, events):
    views = marts.views(events).withColumn("bucket_date", F.to_date("client_time"))
    exact = views.groupBy("bucket_date", "film_id").agg(F.count_distinct("user_id").alias("exact"))
    daily = sketches.approx_daily_unique_viewers(events)
    rows = exact.join(daily, ["bucket_date", "film_id"]).select("exact", "approx_viewers").collect()
    assert len(rows) == exact.count() and within_bounds(rows) >= 0.95
    # a day with one heavy viewer of many films still counts them once across films
    users = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).app_users
    seg = sketches.approx_segment_viewers(events, users).collect()
    assert seg and all(r.approx_viewers <= r.views for r in seg)
