"""Rules that run in turn, previews of stored rules, and the time limit. Users and rules are made up unless read from the tables."""

import time
from datetime import datetime

import oracle
import pytest

from reelpulse.jobs import rules as jobs
from reelpulse.jobs import viewing
from reelpulse.sources.store import VersionedDataset, checkpoint_root

AS_OF = "2026-11-30 15:00:00"


def test_scheduled_rules_over_the_tables(spark, sf001):
    found = {r.rule_code: r for r in jobs.run_scheduled_rules(spark, sf001).collect()}
    assert list(found) == [rule.code for rule, _ in jobs.SCHEDULED_RULES]
    for rule, query in jobs.SCHEDULED_RULES:
        assert found[rule.code].matched_users == query(spark, sf001, AS_OF).select("user_id").distinct().count()
        assert found[rule.code].dispatched_users == found[rule.code].after_cap_users <= found[rule.code].matched_users


PREVIEW_SQL = """
WITH found AS ({query}),
today AS (SELECT user_id FROM dispatch_log WHERE sent_at >= TIMESTAMPTZ '2026-11-30 00:00:00+00' GROUP BY user_id HAVING count(*) >= 3),
recent AS (SELECT user_id FROM dispatch_log WHERE rule_code = '{code}' AND sent_at > TIMESTAMPTZ '2026-11-30 15:00:00+00' - INTERVAL {days} DAY),
found_users AS (SELECT DISTINCT user_id FROM found WHERE user_id IS NOT NULL)
SELECT count(*), count(*) FILTER (user_id NOT IN (FROM today) AND user_id NOT IN (FROM recent)) FROM found_users
"""


def test_dashboards_leave_stored_marts_alone(spark, sf001):
    viewing.segment_film_activity(spark, sf001)
    viewing.rule_conversion(spark, sf001)
    stored = [VersionedDataset(spark, f"{checkpoint_root(spark)}/stored/{mart}") for mart in ("segment_film_activity", "rule_conversion")]
    before = [d.versions() for d in stored]
    assert viewing.top_segments(spark, sf001).count() and viewing.click_rate(spark, sf001).count() and viewing.conversion_funnel(spark, sf001).count() == 2
    assert before == [d.versions() for d in stored] and all(before)
