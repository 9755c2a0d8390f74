"""Hand-built cases for rule audit, accounts and task creation (inputs made up for the tests)."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import oracle
import pytest

from reelpulse.plans import accounts, logs, messaging, search


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


def test_roles_permissions_sessions_identities(spark):
    users = spark.createDataFrame([("u1", False, "a@example.test"), ("u2", True, None), ("u3", False, "c@example.test")],
                                  "id string, is_superuser boolean, email string")
    roles_df = spark.createDataFrame([("r1", "admin"), ("r2", "editor")], "id string, name string")
    assign = spark.createDataFrame([("u1", "r2"), ("u1", "r1"), ("u3", "gone")], "user_id string, role_id string")
    ur = accounts.user_roles(users, assign, roles_df)
    assert {r.user_id: r.roles for r in ur.collect()} == {"u1": ["admin", "editor"], "u2": [], "u3": []}
    assert {r.user_id: r.allowed for r in accounts.effective_permissions(ur).collect()} == \
        {"u1": True, "u2": True, "u3": False}

    tokens = spark.createDataFrame(
        [("t1", "u1", ts("2026-11-01 00:00:00"), ts("2026-12-10 00:00:00")),
         ("t2", "u1", ts("2026-11-20 00:00:00"), ts("2026-12-10 00:00:00")),
         ("t3", "u3", ts("2026-11-20 00:00:00"), ts("2026-11-30 00:00:00")),
         ("t4", "u3", ts("2026-11-25 00:00:00"), ts("2026-12-10 00:00:00"))],
        "id string, user_id string, created_at timestamp, expires_at timestamp")
    logouts = spark.createDataFrame([("u1", None, ts("2026-11-10 00:00:00")), ("u3", "t4", ts("2026-11-26 00:00:00"))],
                                    "user_id string, token_id string, logged_out_at timestamp")
    live = sorted(r.id for r in accounts.live_sessions(tokens, logouts, "2026-12-01 00:00:00").collect())
    # t1 began before the all-device logout; t3 expired; t4 was logged out itself
    assert live == ["t2"]

    links = spark.createDataFrame([("u3", "ya", "p3")], "user_id string, provider string, provider_user_id string")
    sign_ins = spark.createDataFrame([("ya", "p3", None), ("ya", "p1", "a@example.test"), ("ya", "p9", None),
                                      ("ya", "p8", "new@example.test")],
                                     "provider string, provider_user_id string, provider_email string")
    got = {r.provider_user_id: (r.outcome, r.user_id)
           for r in accounts.resolve_identities(sign_ins, links, users).collect()}
    # a NULL provider email never matches an account
    assert got == {"p3": ("linked", "u3"), "p1": ("link_required", "u1"), "p9": ("new_user", None),
                   "p8": ("new_user", None)}


def test_login_history_pages_newest_first(spark):
    logins = spark.createDataFrame([(f"l{i}", "u1", ts(f"2026-11-{i + 1:02d} 00:00:00")) for i in range(25)]
                                   + [("x", "u2", ts("2025-12-31 23:00:00"))],
                                   "id string, user_id string, created_at timestamp")
    page = accounts.login_history(logins, limit=20, offset=0).collect()
    u1 = sorted((r.pos, r.id) for r in page if r.user_id == "u1")
    assert len(u1) == 20 and u1[0] == (1, "l24") and all(r.total == 25 for r in page if r.user_id == "u1")
    assert [r.year for r in page if r.user_id == "u2"] == [2025]


def test_tasks_from_requests_reuse_idempotency_keys(spark):
    templates_df = spark.createDataFrame([("tp1", "welcome", True), ("tp2", "old", False)],
                                         "id string, code string, is_active boolean")
    existing = spark.createDataFrame([("task-9", "k-known")], "id string, idempotency_key string")
    requests = spark.createDataFrame(
        [("q1", "user_event", "welcome", "u1", "email", None, "k-known", ts("2026-11-01 00:00:00")),
         ("q2", "campaign", "welcome", None, "ws", None, "k-new", ts("2026-11-01 00:00:00")),
         ("q3", "campaign", "welcome", None, "ws", None, "k-new", ts("2026-11-02 00:00:00")),
         ("q4", "user_event", "welcome", "u2", "email", None, None, ts("2026-11-01 00:00:00")),
         ("q5", "user_event", "welcome", "u3", "email", None, None, ts("2026-11-01 00:00:00")),
         ("q6", "user_event", "old", "u1", "email", None, None, ts("2026-11-01 00:00:00")),
         ("q7", "user_event", "welcome", "u1", "sms", None, None, ts("2026-11-01 00:00:00"))],
        "request_id string, kind string, template_code string, user_id string, channel string, params string, "
        "idempotency_key string, requested_at timestamp")
    got = {r.request_id: r for r in messaging.tasks_from_requests(requests, templates_df, existing).collect()}
    assert set(got) == {"q1", "q2", "q3", "q4", "q5"}
    assert got["q1"].task_id == "task-9" and not got["q1"].created
    assert got["q2"].task_id == got["q3"].task_id and got["q2"].created and not got["q3"].created
    assert got["q4"].task_id != got["q5"].task_id
    assert got["q4"].name == "event:welcome:u2" and got["q2"].name == "task:welcome"


def test_search_sync_second_pass_emits_nothing(spark, sf001, tmp_path):
    from reelpulse.jobs import catalog as catalog_jobs
    from reelpulse.plans.search import SearchIndexStore

    root = str(tmp_path / "index")
    first = catalog_jobs.sync_film_search_index(spark, sf001, store_root=root)
    n = first.count()
    assert n > 0
    store = SearchIndexStore(spark, root)
    assert store.documents().count() == n and store.stored_mark() == ts("2026-12-01 00:00:00")
    # the next pass starts at the stored mark
    assert catalog_jobs.sync_film_search_index(spark, sf001, store_root=root).count() == 0
    assert store.films.manifest().last_batch == 1 and store.documents().count() == n


def test_outbox_enqueue_is_idempotent_and_claims_apply(spark):
    cols = ("id string, task_id string, user_id string, run_at timestamp, channel string, recipient_address string, "
            "subject string, body string, body_format string, status string, attempts int, last_error string, "
            "next_attempt_at timestamp, created_at timestamp, queued_at timestamp, sent_at timestamp")
    outbox = spark.createDataFrame([("m0", "t", "u0", ts("2026-11-01 00:00:00"), "ws", None, "s", "b", "text", "sent", 1,
                                     None, None, ts("2026-11-01 00:00:00"), None, None)], cols)
    batch = spark.createDataFrame([("t", "u0", ts("2026-11-01 00:00:00"), "ws"), ("t", "u1", ts("2026-11-01 00:00:00"),
                                                                                 "ws"),
                                   ("t", "u1", ts("2026-11-01 00:00:00"), "ws")],
                                  "task_id string, user_id string, run_at timestamp, channel string")
    once = messaging.enqueue_messages(outbox, batch, "2026-11-02 00:00:00")
    twice = messaging.enqueue_messages(once, batch, "2026-11-03 00:00:00")
    rows = {(r.user_id, r.status, r.id) for r in twice.collect()}
    assert len(rows) == 2 and ("u0", "sent", "m0") in rows
    new_id = [r.id for r in once.collect() if r.user_id == "u1"][0]
    assert [r.id for r in messaging.enqueue_messages(outbox, batch).collect() if r.user_id == "u1"] == [new_id]
    claimed = messaging.claim_messages(once, "2026-11-05 00:00:00", n=10)
    after = messaging.apply_changes(once, claimed)
    assert {r.user_id: r.status for r in after.collect()} == {"u0": "sent", "u1": "queued"}
    assert messaging.claim_messages(after, "2026-11-05 00:00:00").count() == 0


def test_user_validation_resolves_chains(spark):
    # made-up accounts: B repeats A's login, so B is rejected and C may use B's email
    users = spark.createDataFrame(
        [("A", "alice", "e1", ts("2026-01-01 00:00:00"), None, None, None),
         ("B", "alice", "e2", ts("2026-01-02 00:00:00"), None, None, None),
         ("C", "carol", "e2", ts("2026-01-03 00:00:00"), None, None, None),
         ("D", "dave", "e2", ts("2026-01-04 00:00:00"), None, None, None),
         ("E", "eddie", None, ts("2026-01-05 00:00:00"), 151, None, None),
         ("F", "eddie", None, ts("2026-01-06 00:00:00"), 150, "RUS", None),
         ("G", "eddie", None, ts("2026-01-07 00:00:00"), 0, "ru", "x" * 16)],
        "id string, login string, email string, created_at timestamp, age int, country string, gender string")
    got = {r.id: r.accepted for r in accounts.validate_users(users).collect()}
    assert got == {"A": True, "B": False, "C": True, "D": False, "E": False, "F": False, "G": True}


def test_requeue_boundaries(spark):
    outbox = spark.createDataFrame(
        [("q1", "queued", ts("2026-11-30 23:55:00"), None), ("q2", "queued", ts("2026-11-30 23:54:59"), "x"),
         ("s1", "sending", ts("2026-11-30 23:50:00"), None), ("s2", "sending", ts("2026-11-30 23:49:59"), None),
         ("n", "queued", None, None)],
        "id string, status string, queued_at timestamp, last_error string")
    got = {r.id: r.last_error for r in messaging.requeue_stuck(outbox, "2026-12-01 00:00:00").collect()}
    assert got == {"q2": "x [recovery: stuck from queued]", "s2": " [recovery: stuck from sending]"}


def test_rate_window_boundary(spark):
    access = spark.createDataFrame(
        [(1, "/a?x=1", "10.0.0.1", ts("2026-09-01 00:00:00")), (2, "/a", "10.0.0.1", ts("2026-09-01 00:00:30")),
         (3, "/a", "10.0.0.1", ts("2026-09-01 00:01:00")), (4, "/a", "10.0.0.2", ts("2026-09-01 00:00:30")),
         (5, "/a", "10.0.0.1", ts("2026-09-01 00:01:59")), (6, "/a", "10.0.0.1", ts("2026-09-01 00:01:59"))],
        "log_offset long, request_uri string, remote_addr string, event_time timestamp")
    got = {r.log_offset: r.flagged for r in logs.flag_rate_limited(access, limit=1, period_seconds=60).collect()}
    # the query string is not part of the key; a hit exactly 60 s after the window opened starts a new one
    assert got == {1: False, 2: True, 3: False, 4: False, 5: True, 6: True}


def test_rate_flags_of_a_busy_address_match_a_sequential_scan(spark):
    # requests made up for the test: one address without a pause, many hits a second, offsets out of order
    rng = random.Random(5)
    start = datetime(2026, 9, 1)
    hits = [(off, rng.choice(["/a?x=1", "/a", None]), "10.0.0.1" if rng.random() < 0.8 else rng.choice(["10.0.0.2", None]),
             start + timedelta(seconds=int(rng.triangular(0, 90, 10)))) for off in rng.sample(range(10_000), 1500)]
    access = spark.createDataFrame(hits + hits[:50], "log_offset long, request_uri string, remote_addr string, event_time timestamp")
    expected, windows = {}, {}
    for off, uri, addr, at in sorted(hits, key=lambda h: (h[3], h[0])):
        key = (uri and uri.split("?")[0], addr)
        opened, n = windows.get(key, (at, 0))
        opened, n = (at, 1) if at >= opened + timedelta(seconds=7) else (opened, n + 1)
        windows[key] = opened, n
        expected[off] = n > 20
    got = logs.flag_rate_limited(access, limit=20, period_seconds=7).collect()
    assert len(got) == len(hits) and {r.log_offset: r.flagged for r in got} == expected


@pytest.mark.parametrize("compact_after", [2, 100])
def test_search_sync_replaces_only_changed_films(spark, tmp_path, compact_after):
    # titles made up for the test
    def docs(**titles):
        return spark.createDataFrame([(i, t, None, [], [], []) for i, t in titles.items()],
                                     "id string, title string, description string, actors_names array<string>, "
                                     "writers_names array<string>, directors_names array<string>")

    store = search.SearchIndexStore(spark, str(tmp_path), compact_after)
    assert store.stored_mark() is None
    store.sync(docs(a="Copper River", b="Lantern Bay", c="Orchard"), "2026-09-01")
    store.sync(docs(b="Orchard Bay"), "2026-09-02")
    store.sync(docs(c="The", d="Quiet Water"), "2026-09-03 00:00:00.000001")
    current = docs(a="Copper River", b="Orchard Bay", c="The", d="Quiet Water")
    assert oracle.diff_frames(store.documents(), current) is None
    assert oracle.diff_frames(store.postings(), search.build_text_index(current)) is None
    assert store.stored_mark() == datetime(2026, 9, 3, 0, 0, 0, 1)
