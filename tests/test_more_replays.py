"""More independent checks: an encode/decode round trip, merges, error counts, log parsing, percentiles."""

from __future__ import annotations

import json
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import oracle
import replays
from reelpulse.jobs import events as ev
from reelpulse.plans import ingest, logs
from reelpulse.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_encode_then_decode_gives_the_events_back(spark, folder):
    stored = Tables(spark, folder).user_events
    encoded = ingest.encode_events(stored).withColumn("msg_offset", F.monotonically_increasing_id())
    messages = encoded.select("msg_offset", "topic", "msg_key", "value")
    decoded = ingest.decode_events(messages).drop("msg_offset")
    accepted = ingest.validate_events(messages).filter("accepted").join(encoded, "msg_offset") \
        .select("request_id", "event_type")
    expected = stored.join(accepted, ["request_id", "event_type"], "left_semi")
    def same_json(df):
        # payload spacing and key order are free; compare the parsed value
        return df.withColumn("payload", F.to_json(F.try_parse_json("payload"))).select(*ingest.EVENT_COLUMNS)
    assert oracle.diff_frames(same_json(decoded), same_json(expected)) is None
    # views with a UUID film and an integer progress, and every click, always survive the round trip
    assert accepted.count() >= stored.filter("event_type = 'click'").count()


def test_backfill_replaces_by_key_and_keeps_the_rest(spark, folder):
    t = Tables(spark, folder)
    msgs = [r.asDict() for r in t.event_messages.collect()]
    latest = replays.dedup([replays.decode_record(r["msg_offset"], r["topic"], r["value"]) for r in msgs
                            if replays.accept_record(r["topic"], r["value"])])
    stored = {(r.request_id, r.event_type): r.asDict() for r in t.user_events.collect()}
    got = {(r.request_id, r.event_type): r.asDict() for r in ev.backfill_user_events(spark, folder).collect()}
    assert set(got) == set(stored) | set(latest)
    for k, row in got.items():
        src = latest.get(k) or stored[k]
        for c in ("user_id", "client_time", "film_id", "progress_seconds"):
            assert oracle.norm(row[c]) == oracle.norm(src[c]), (k, c)


def test_load_error_report_counts(spark, folder):
    msgs = [r.asDict() for r in Tables(spark, folder).event_messages.collect()]
    records = Counter(m["topic"] for m in msgs)
    errors = Counter(m["topic"] for m in msgs if not replays.accept_record(m["topic"], m["value"]))
    got = {r.topic: (r.records, r.errors, r.over_budget) for r in ev.load_error_report(spark, folder).collect()}
    assert got == {t: (records[t], errors[t], errors[t] > 1000) for t in records}


ACCESS = re.compile(r'^(\S+) - (.*?) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
                    r'"([A-Za-z]+) (.*?) HTTP/(\d+(?:\.\d+)?)" (\d+) (\d+) "(.*?)" "(.*?)" "(.*?)" (.*?) (.*)$')


def test_access_lines_and_json_enrichment(spark, folder):
    lines = [r.asDict() for r in Tables(spark, folder).container_logs.collect()]
    expected = {r["log_offset"]: ACCESS.match(r["message"]).groups() for r in lines
                if r["container_name"] == "movies-nginx" and ACCESS.match(r["message"])}
    got = {r.log_offset: r for r in ev.parse_access_logs(spark, folder).collect()}
    assert set(got) == set(expected)
    for off, g in expected.items():
        r = got[off]
        assert (r.remote_addr, r.request_method, r.request_uri, r.http_version, r.status, r.request_id,
                r.limit_req_status) == (g[0], g[3], g[4], g[5], int(g[6]), g[11], g[12])

    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False
    enriched = ev.enrich_logs(spark, folder).collect()
    assert len(enriched) == len(lines)
    assert Counter((r.log_offset, r.log_data is not None) for r in enriched) == \
        Counter((r["log_offset"], is_object(r["message"])) for r in lines)


def test_latency_percentiles_match_numpy(spark, folder):
    lines = [r.asDict() for r in Tables(spark, folder).container_logs.collect()]
    values = {}
    for r in lines:
        try:
            o = json.loads(r["message"])
        except ValueError:
            continue
        if isinstance(o, dict) and isinstance(o.get("duration_ms"), (int, float)) and not isinstance(
                o.get("duration_ms"), bool):
            values.setdefault(r["container_name"], []).append(float(o["duration_ms"]))
    got = {r.service: r for r in logs.latency_summary(logs.durations(Tables(spark, folder).container_logs))
           .collect()}
    assert set(got) == set(values)
    for svc, v in values.items():
        a = np.array(v)
        r = got[svc]
        assert r.n == len(v)
        assert np.allclose([r.mean, r.median, r.p95, r.p99, r.min, r.max],
                           [a.mean(), np.percentile(a, 50), np.percentile(a, 95), np.percentile(a, 99), a.min(),
                            a.max()])


def test_user_profile_summary(spark, folder):
    from reelpulse.jobs import community as co

    t = Tables(spark, folder)
    changes = [r.asDict() for r in t.content_changes.collect()]
    reviews, _ = replays.replay_reviews(changes)
    views = Counter()
    last = {}
    for r in t.user_events.filter("event_type = 'view'").select("user_id", "client_time").collect():
        views[r.user_id] += 1
        last[r.user_id] = max(last.get(r.user_id, r.client_time), r.client_time)
    ratings = Counter(u for u, _ in replays.live_pairs(changes, "rating", "put"))
    bookmarks = Counter(u for u, _ in replays.live_pairs(changes, "bookmark", "add"))
    written = Counter(v["user_id"] for v in reviews.values())
    messages = Counter(r.user_id for r in t.outbox_messages.select("user_id").collect())
    sends = Counter(r.user_id for r in t.dispatch_log.select("user_id").collect())
    got = {r.user_id: r for r in co.user_profile_summary(spark, folder).collect()}
    assert set(got) == {r.id for r in t.app_users.select("id").collect()}
    for u, r in got.items():
        assert (r.views, oracle.norm(r.last_watch_at), r.ratings, r.bookmarks, r.reviews, r.messages, r.sends) == \
            (views[u], oracle.norm(last.get(u)), ratings[u], bookmarks[u], written[u], messages[u], sends[u]), u


def test_film_engagement_report(spark, folder):
    from reelpulse.jobs import community as co

    t = Tables(spark, folder)
    changes = [r.asDict() for r in t.content_changes.collect()]
    reviews, _ = replays.replay_reviews(changes)
    views, viewers, best = Counter(), {}, {}
    for r in t.user_events.filter("event_type = 'view' AND film_id IS NOT NULL") \
            .select("user_id", "film_id", "progress_seconds").collect():
        views[r.film_id] += 1
        viewers.setdefault(r.film_id, set()).add(r.user_id)
        if r.progress_seconds is not None:
            k = (r.film_id, r.user_id)
            best[k] = max(best.get(k, r.progress_seconds), r.progress_seconds)
    quits = Counter(f for (f, _), p in best.items() if p < 900)
    scores = {}
    rating_rows = {c["change_id"]: c for c in changes if c["entity"] == "rating"}
    current = {}
    for c in sorted(rating_rows.values(), key=lambda c: (c["changed_at"], c["change_id"])):
        k = (c["user_id"], c["film_id"])
        if c["op"] == "delete":
            current.pop(k, None)
        elif c["op"] == "put" and c["score"] is not None and 0 <= c["score"] <= 10:
            current[k] = c["score"]
    for (_, f), s in current.items():
        scores.setdefault(f, []).append(s)
    marks = Counter(f for _, f in replays.live_pairs(changes, "bookmark", "add"))
    written = Counter(v["film_id"] for v in reviews.values())
    got = {r.film_id: r for r in co.film_engagement_report(spark, folder).collect()}
    assert set(got) == {r.id for r in t.film_work.select("id").collect()}
    for f, r in got.items():
        avg = sum(scores[f]) / len(scores[f]) if f in scores else None
        assert (r.views, r.viewers, r.early_quits, r.ratings, oracle.norm(r.avg_score), r.bookmarks, r.reviews) == \
            (views[f], len(viewers.get(f, ())), quits[f], len(scores.get(f, [])), oracle.norm(avg), marks[f],
             written[f]), f


def test_vote_totals_and_review_ranks(spark, folder):
    from reelpulse.jobs import community as co

    changes = [r.asDict() for r in Tables(spark, folder).content_changes.collect()]
    reviews, votes = replays.replay_reviews(changes)
    likes = Counter(rid for (rid, _), s in votes.items() if s == 1)
    dislikes = Counter(rid for (rid, _), s in votes.items() if s == -1)
    got = {r.review_id: (r.film_id, r.likes, r.dislikes) for r in co.review_vote_totals(spark, folder).collect()}
    assert got == {rid: (v["film_id"], likes[rid], dislikes[rid]) for rid, v in reviews.items()}
    ranked = co.rank_reviews(spark, folder, "likes", True).collect()
    by_film = {}
    for rid, v in reviews.items():
        by_film.setdefault(v["film_id"], []).append((-likes[rid], rid))
    expected = {(f, i + 1): rid for f, items in by_film.items() for i, (_, rid) in enumerate(sorted(items))}
    assert {(r.film_id, r.pos): r.review_id for r in ranked} == expected
    assert all(r.total == len(by_film[r.film_id]) for r in ranked)


def test_film_documents(spark, folder):
    from reelpulse.jobs import catalog as cj

    t = Tables(spark, folder)
    genres = {r.id: r.name for r in t.genre.collect()}
    people = {r.id: r.full_name for r in t.person.collect()}
    lists = {}
    for r in t.genre_film_work.collect():
        if r.genre_id in genres:
            lists.setdefault((r.film_work_id, "genres"), []).append((r.genre_id, genres[r.genre_id]))
    for r in t.person_film_work.collect():
        if r.person_id in people and r.role in ("actor", "writer", "director"):
            lists.setdefault((r.film_work_id, r.role + "s"), []).append((r.person_id, people[r.person_id]))
    got = cj.film_documents(spark, folder).collect()
    assert len(got) == t.film_work.count()
    for d in got:
        for field in ("genres", "actors", "writers", "directors"):
            assert sorted((x.id, x.name) for x in d[field]) == sorted(lists.get((d.id, field), []))
        for role in ("actors", "writers", "directors"):
            assert sorted(d[f"{role}_names"]) == sorted(n for _, n in lists.get((d.id, role), []))
