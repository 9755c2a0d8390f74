"""Sequential operators equal plain-Python replays of the same rows."""

from __future__ import annotations

import pytest

import oracle
import replays
from reelpulse.jobs import accounts as ac
from reelpulse.jobs import community as co
from reelpulse.jobs import events as ev
from reelpulse.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_validate_and_dedup_events(spark, folder):
    msgs = [r.asDict() for r in Tables(spark, folder).event_messages.collect()]
    expected = {r["msg_offset"]: replays.accept_record(r["topic"], r["value"]) for r in msgs}
    got = {r.msg_offset: r.accepted for r in ev.validate_events(spark, folder).collect()}
    assert got == expected
    decoded = [replays.decode_record(r["msg_offset"], r["topic"], r["value"]) for r in msgs if expected[r["msg_offset"]]]
    best = replays.dedup(decoded)
    rows = {(r.request_id, r.event_type): r.asDict() for r in ev.dedup_events(spark, folder).collect()}
    assert set(rows) == set(best)
    for k, r in rows.items():
        assert all(oracle.norm(best[k][c]) == oracle.norm(v) for c, v in r.items()), k


def test_rejections_name_a_reason(spark, folder):
    rows = ev.validate_events(spark, folder).collect()
    assert all((r.reject_reason is None) == r.accepted for r in rows)
    assert any(not r.accepted for r in rows)


def test_reviews_and_votes(spark, folder):
    changes = [r.asDict() for r in Tables(spark, folder).content_changes.collect()]
    live, votes = replays.replay_reviews(changes)
    got = {r.review_id: r.asDict() for r in co.apply_reviews(spark, folder).collect()}
    assert set(got) == set(live)
    for k, r in got.items():
        for c in ("user_id", "film_id", "title", "text", "created_at", "updated_at"):
            assert oracle.norm(r[c]) == oracle.norm(live[k][c]), (k, c)
    got_votes = {(r.review_id, r.user_id): r.score for r in co.apply_review_votes(spark, folder).collect()}
    assert got_votes == votes


def test_validate_users(spark, folder):
    users = [r.asDict() for r in Tables(spark, folder).app_users.collect()]
    expected = replays.validate_users(users)
    got = {r.id: r.accepted for r in ac.validate_users(spark, folder).collect()}
    assert got == expected


def test_rate_limit_flags(spark, folder):
    access = [r.asDict() for r in ev.parse_access_logs(spark, folder).collect()]
    hits = [{"path": a["request_uri"].split("?", 1)[0], "remote_addr": a["remote_addr"],
             "event_time": a["event_time"], "log_offset": a["log_offset"]} for a in access if a["event_time"]]
    expected = replays.rate_flags(hits)
    got = {r.log_offset: r.flagged for r in ev.flag_rate_limited(spark, folder).collect()}
    assert got == expected


def test_email_clicks(spark, folder):
    access = [r.asDict() for r in ev.parse_access_logs(spark, folder).collect()]
    expected = replays.email_click_ids(access)
    got = {r.request_id: (r.user_id, r.rule_code, r.client_time) for r in ev.email_clicks(spark, folder).collect()}
    assert got == expected
    assert got
