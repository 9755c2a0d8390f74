"""Single cases of acceptance, registration, search and templates. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import replays
from pyspark.sql import functions as F

from reelpulse.plans import accounts, community, ingest, search, templates

UUID = "0b7f0d0e-1111-4222-8333-444455556666"


def test_event_times_and_integers(spark):
    def view(stamp: str, progress: str) -> str:
        return json.dumps({"request_id": UUID, "user_id": UUID, "film_id": UUID, "timestamp": stamp, "server_timestamp": "2026-11-01T00:00:00Z"})[:-1] + f', "progress_seconds": {progress}}}'
    cases = [("2026-11-01T10:00:00+03:00", "5", True), ("20261101T000000Z", "5", True), ("12:30", "5", False), ("2026", "5", False),
             ("2026-11-01T10:00:00Z", "12345678901234567890", True), ("2026-11-01T10:00:00Z", "1.0", False), ("2026-11-01T10:00:00Z", "1.5", False)]
    rows = [(i, "views", None, view(s, p), dt.datetime(2026, 11, 1)) for i, (s, p, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "msg_offset long, topic string, msg_key string, value string, broker_time timestamp")
    assert {r.msg_offset: r.accepted for r in ingest.validate_events(df).collect()} == {i: ok for i, (*_, ok) in enumerate(cases)}


def test_registration_chain(spark):
    # Each record shares its login with the one before and its email with the one after, so every other one is accepted.
    rows = [(f"{i:03}", f"login{(i + 1) // 2}", f"mail{i // 2}@x.example", dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i)) for i in range(12)]
    df = spark.createDataFrame(rows, "id string, login string, email string, created_at timestamp")
    df = df.withColumns({"age": F.lit(30), "country": F.lit("DE"), "gender": F.lit(None).cast("string")})
    logins, emails, want = set(), set(), {}
    for i, login, email, _ in rows:
        want[i] = login not in logins and email not in emails
        if want[i]:
            logins.add(login)
            emails.add(email)
    assert {r.id: r.accepted for r in accounts.validate_users(df).collect()} == want


def test_every_close_term_is_a_variant(spark):
    q = spark.createDataFrame([("star",), ("trekking",), ("ab",)], "query_term string")
    v = spark.createDataFrame([("star",), ("stark",), ("tsar",), ("stars",), ("starks",), ("trekkin",), ("terkking",), ("trek",), ("a",), ("ab",)], "term string")
    assert {(r.query_term, r.term) for r in search.fuzzy_expand(q, v).collect()} == {
        ("star", "star"), ("star", "stark"), ("star", "stars"), ("star", "tsar"), ("trekking", "trekkin"), ("trekking", "terkking"), ("ab", "ab")}


def test_condition_on_a_value(spark):
    source = "{% if params.top is defined and params.top %}For you: {{ params.top | join(', ') }}{% else %}New films{% endif %}"
    rows = [({"top": '["Drama", "War"]'},), ({"top": "[ ]"},), ({},)]
    df = spark.createDataFrame(rows, "params map<string,string>")
    assert [r[0] for r in df.select(templates.compile_template(source).text).collect()] == ["For you: Drama, War", "New films", "New films"]


def test_author_changes_a_review_whose_id_an_invalid_create_used_first(spark):
    rows = [(1, "create", "r1", "ann", "  "), (2, "create", "r1", "ben", "good"), (3, "patch", "r1", "ben", "better"),
            (4, "create", "r2", "ann", None), (5, "create", "r2", "ben", "fine"), (6, "delete", "r2", "ben", None)]
    full = [(i, dt.datetime(2026, 9, 1, 0, i), "review", op, rid, user, f"film of {rid}", None, text, None) for i, op, rid, user, text in rows]
    changes = spark.createDataFrame(full, "change_id long, changed_at timestamp, entity string, op string, review_id string, user_id string, film_id string, title string, text string, score short")
    assert [(r.review_id, r.user_id, r.text) for r in community.apply_reviews(changes).collect()] == [("r1", "ben", "better")]


def reviews_after(spark, rows):
    """Live reviews after made-up changes (change_id, op, review_id, user_id, film_id, text), and the votes on them."""
    full = [(i, dt.datetime(2026, 9, 1) + dt.timedelta(minutes=i), "review_vote" if op == "put" else "review", op, rid, user, film, None, text, 1 if op == "put" else None)
            for i, op, rid, user, film, text in rows]
    changes = spark.createDataFrame(full, "change_id long, changed_at timestamp, entity string, op string, review_id string, user_id string, film_id string, title string, text string, score short")
    live = {r.review_id: (r.user_id, r.text) for r in community.apply_reviews(changes).collect()}
    return live, {(r.review_id, r.user_id) for r in community.apply_review_votes(changes).collect()}


def test_id_of_a_live_review_is_taken(spark):
    live, votes = reviews_after(spark, [(1, "create", "r", "ann", "f", "good"), (2, "put", "r", "cat", None, None), (3, "create", "r", "ben", "g", "bad"), (4, "patch", "r", "ben", None, "worse")])
    assert live == {"r": ("ann", "good")} and votes == {("r", "cat")}


def test_id_of_a_rejected_create_is_free(spark):
    rows = [(1, "create", "q", "ann", "f", "first"), (2, "create", "r", "ann", "f", "second"), (3, "create", "r", "ben", "f", "good"), (4, "patch", "r", "ben", None, "better")]
    assert reviews_after(spark, rows)[0] == {"q": ("ann", "first"), "r": ("ben", "better")}


def test_id_of_a_deleted_review_is_free(spark):
    rows = [(1, "create", "r", "ann", "f", "first"), (2, "put", "r", "cat", None, None), (3, "delete", "r", "ann", None, None), (4, "create", "r", "ben", "f", "good"),
            (5, "patch", "r", "ben", None, "better"), (6, "put", "r", "dan", None, None), (7, "create", "s", "ann", "f", "again"), (8, "create", "s", "eve", "f", "late")]
    live, votes = reviews_after(spark, rows)
    assert live == {"r": ("ben", "better"), "s": ("ann", "again")} and votes == {("r", "dan")}


def test_review_without_film_is_rejected(spark):
    assert reviews_after(spark, [(1, "create", "r", "ann", None, "good"), (2, "create", None, "ann", "f", "good")])[0] == {}


def test_random_changes_with_reused_ids(spark):
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        world, op = rng.randrange(100), rng.choice(["create", "create", "create", "patch", "delete", "put"])
        name = lambda kind, n: f"{kind}{world}-{rng.randrange(n)}"
        rows.append((i, op, name("r", 4), name("u", 3), name("f", 3) if op == "create" else None, rng.choice(["fine", "good", " "])))
    changes = [{"change_id": i, "changed_at": i, "entity": "review_vote" if op == "put" else "review", "op": op, "review_id": rid, "user_id": user, "film_id": film,
                "title": None, "text": text, "score": 1} for i, op, rid, user, film, text in rows]
    live, votes = replays.replay_reviews(changes)
    assert reviews_after(spark, rows + rows[::7]) == ({rid: (r["user_id"], r["text"]) for rid, r in live.items()}, set(votes))
