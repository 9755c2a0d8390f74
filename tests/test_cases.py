"""Small hand-built cases: the original service's own examples, boundaries and quirks."""

from __future__ import annotations

import json
import uuid
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelpulse.functions import ids, jsontext, stemmers, text
from reelpulse.operators.keyed import gap_segments, global_positions, number_within, running_last, running_total
from reelpulse.plans import (catalog, community, dimensions, ingest, marts, messaging, search,
                             templates)


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


def audience(spark, rows, with_context=True):
    schema = "user_id string, context string" if with_context else "user_id string"
    return spark.createDataFrame(rows, schema)


def history(spark, rows):
    return spark.createDataFrame([(r, u, ts(t), "email") for r, u, t in rows],
                                 "rule_code string, user_id string, sent_at timestamp, channel string")


def test_url_uuid5_matches_python(spark):
    names = ["rule:run:user", "winback_7d::0459c98f-2319-4b73-9428-0e64be3cf490", "ключ"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string")
           .select(ids.url_uuid5(F.col("n"))).collect()]
    assert got == [str(uuid.uuid5(uuid.NAMESPACE_URL, n)) for n in names]


@pytest.mark.parametrize("payload", [{"t": "x" * 8124}, {"t": "x" * 8125}, {"t": "я" * 1354}, {"t": "я" * 1355},
                                     {"t": "\U0001F600" * 10, "n": [1, 2.5, None, True]}])
def test_payload_length_counts_ascii_escapes(spark, payload):
    expected = len(json.dumps(payload, separators=(",", ":")))
    got = spark.createDataFrame([(json.dumps(payload, ensure_ascii=False),)], "v string") \
        .select(jsontext.ascii_escaped_length(F.parse_json("v"))).first()[0]
    assert got == expected


def test_payload_limit_boundary(spark):
    def record(n):
        return json.dumps({"request_id": str(uuid.uuid4()), "user_id": str(uuid.uuid4()), "event_type": "e",
                           "timestamp": "2026-11-01T00:00:00+00:00", "server_timestamp": "2026-11-01T00:00:01+03:00",
                           "payload": {"t": "x" * (n - 8)}})
    msgs = spark.createDataFrame([(1, "custom_events", None, record(8132)), (2, "custom_events", None, record(8133))],
                                 "msg_offset long, topic string, msg_key string, value string")
    got = {r.msg_offset: r.accepted for r in ingest.validate_events(msgs).collect()}
    assert got == {1: True, 2: False}


@pytest.mark.parametrize("age,band", [(17, "0-17"), (18, "18-24"), (24, "18-24"), (25, "25-34"), (54, "45-54"),
                                      (55, "55+"), (None, "X")])
def test_segment_code_age_bands(spark, age, band):
    df = spark.createDataFrame([("Female", age, None)], "g string, a int, c string")
    assert df.select(dimensions.segment_code(F.col("g"), F.col("a"), F.col("c"))).first()[0] == f"Female_{band}_X"


def test_calendar_is_iso(spark):
    cal = dimensions.dim_date(spark, date(2026, 11, 28), date(2026, 11, 30)).orderBy("date").collect()
    assert [(r.day_of_week, r.is_weekend, r.week_of_year) for r in cal] == [(6, True, 48), (7, True, 48),
                                                                            (1, False, 49)]


def test_user_activity_boundaries(spark):
    rows = [("u1", ts("2026-11-01 00:00:00")), ("u1", ts("2026-11-01 00:00:01")), ("u2", ts("2026-12-05 00:00:00"))]
    rows += [("u3", ts("2026-11-20 00:00:00"))] * 12 + [("u4", ts("2026-11-20 00:00:00"))] * 11
    ev = spark.createDataFrame([(u, "view", t) for u, t in rows], "user_id string, event_type string, client_time timestamp")
    got = {r.user_id: (r.watches_last_30d, r.was_active_last_month) for r in marts.user_activity(ev).collect()}
    # exactly 30 days old does not count; a future-dated view does
    assert got == {"u1": (1, False), "u2": (1, False), "u3": (12, True), "u4": (11, False)}


def test_top_genres_break_ties_by_name(spark):
    ev = spark.createDataFrame([("u", "view", ts("2026-11-20 00:00:00"), f) for f in ("f1", "f2", "f3", "f4")],
                               "user_id string, event_type string, client_time timestamp, film_id string")
    links = spark.createDataFrame([("f1", "g_d"), ("f2", "g_b"), ("f3", "g_c"), ("f4", "g_a"), ("f4", "g_d")],
                                  "film_work_id string, genre_id string")
    genre = spark.createDataFrame([("g_a", "Action"), ("g_b", "Comedy"), ("g_c", "Drama"), ("g_d", "Western")],
                                  "id string, name string")
    assert marts.user_top_genres(ev, links, genre).first().top_genres == ["Western", "Action", "Comedy"]


def test_film_without_genres_has_null_genres(spark):
    films = spark.createDataFrame([("f1", "T", "movie", None, None)],
                                  "id string, title string, type string, creation_date date, rating double")
    links = spark.createDataFrame([], "film_work_id string, genre_id string")
    genre = spark.createDataFrame([], "id string, name string")
    r = dimensions.dim_films(films, links, genre).first()
    assert r.genres is None and r.is_new is False


def test_stemmers():
    assert [stemmers.porter(w) for w in ("caresses", "relational", "hopping", "generalizations")] == \
        ["caress", "relat", "hop", "gener"]
    assert [stemmers.russian(w) for w in ("вазы", "лесами", "жестокостью")] == ["ваз", "лес", "жесток"]
    assert text.analyze_token("the") is None and text.analyze_token("и") is None
    assert text.osa_distance("starrr", "star") == 2 and text.osa_distance("ehco", "echo") == 1


def test_search_ignores_case_and_forgives_typing_errors(spark):
    titles = ["Lantern Bay", "A Night With Lanterns Over Quiet Water", "Copper River", "Orchard"]
    docs = spark.createDataFrame([(f"d{i}", t, None, 6.1, [], [], []) for i, t in enumerate(titles)],
                                 "id string, title string, description string, imdb_rating double, "
                                 "actors_names array<string>, writers_names array<string>, directors_names array<string>")
    queries = search.query_frame(spark, ["Lantern", "LANTERN", "lantren", "zeppelin"])
    found = {}
    for hit in search.search_films(search.build_text_index(docs), docs, queries).orderBy("pos").collect():
        found.setdefault(hit.text, []).append(hit.title)
    # the shorter title says more about the word
    assert found == {q: titles[:2] for q in ("Lantern", "LANTERN", "lantren")}


def test_fuzzy_terms_auto_distance(spark):
    films = spark.createDataFrame([("Star Echo",), ("Город",), ("ab",)], "title string")
    got = {(r.query_term, r.term, r.distance) for r in search.fuzzy_terms(films).collect()}
    assert got == {("starrr", "star", 2), ("ehco", "echo", 1), ("город", "город", 0), ("ab", "ab", 0)}


def test_pagination(spark):
    films = spark.createDataFrame([(f"f{i:02d}", f"Movie {i}", float(i % 10)) for i in range(65)],
                                  "id string, title string, rating double")
    links = spark.createDataFrame([], "film_work_id string, genre_id string")
    genre = spark.createDataFrame([], "id string, name string")
    listing = catalog.list_films(films, links, genre, None)
    last = catalog.paginate(listing, 7, 10).collect()
    assert len(last) == 5 and last[0].total_pages == 7
    assert catalog.paginate(listing, 8, 10).count() == 0
    assert catalog.paginate(listing, 1, 20).first().total_pages == 4
    for page, size in ((0, 10), (1, 0), (1, 101)):
        with pytest.raises(ValueError):
            catalog.paginate(listing, page, size)


def test_films_without_a_rating_come_last_in_either_direction(spark):
    films = spark.createDataFrame([("p", "P", 3.2), ("q", "Q", None), ("r", "R", 7.9), ("s", "S", 6.0)], "id string, title string, rating double")
    links = spark.createDataFrame([("p", "g1"), ("q", "g1"), ("r", "g1"), ("s", "g2")], "film_work_id string, genre_id string")
    genre = spark.createDataFrame([("g1", "Noir"), ("g2", "Musical")], "id string, name string")
    ratings = lambda name, *sort: [r.imdb_rating for r in catalog.list_films(films, links, genre, name, *sort).orderBy("pos").collect()]
    assert ratings("Noir") == [7.9, 3.2, None]
    assert ratings("Noir", "imdb_rating") == [3.2, 7.9, None]
    assert ratings(None, "+imdb_rating") == [3.2, 6.0, 7.9, None]


def test_global_positions_match_a_single_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    got = global_positions(df, [F.col("g").desc(), F.col("k").asc()], partitions=7) \
        .orderBy("pos").select("g", "k").collect()
    assert got == df.orderBy(F.col("g").desc(), F.col("k").asc()).select("g", "k").collect()


def outbox(spark, rows):
    return spark.createDataFrame(rows, "id string, status string, attempts int, channel string, "
                                       "recipient_address string")


def test_delivery_retries_then_dead(spark):
    ob = outbox(spark, [("m1", "queued", 0, "ws", None), ("m2", "queued", 0, "email", None),
                        ("m3", "queued", 0, "email", "a@b")])
    results = spark.createDataFrame(
        [(f"m1-{k}", "m1", ts(f"2026-11-01 00:0{k}:00"), False, "offline") for k in range(1, 7)]
        + [("m2-1", "m2", ts("2026-11-01 00:00:00"), False, "x"),
           ("m3-1", "m3", ts("2026-11-01 00:00:00"), False, "x"), ("m3-2", "m3", ts("2026-11-01 00:01:00"), True, None)],
        "result_id string, message_id string, attempted_at timestamp, ok boolean, error string")
    got = {r.id: (r.status, r.attempts) for r in messaging.apply_delivery_results(ob, results).collect()}
    assert got == {"m1": ("dead", 5), "m2": ("dead", 1), "m3": ("sent", 2)}
    one = messaging.apply_delivery_results(ob, results.filter("result_id = 'm1-1'")).first()
    assert one.status == "pending" and one.next_attempt_at == ts("2026-11-01 00:02:00")


def test_template_rendering(spark):
    recipients = spark.createDataFrame(
        [("t", None, "neo", {"rule_code": '"a&b"', "top_genres": '["Drama","Action"]'}),
         ("t", "Ann", "ann", {"rule_code": '"w"'}), ("t2", "Bob", "bob", {})],
        "template_code string, first_name string, login string, params map<string,string>")
    tpl = {"t": {"subject_template": "Hi {{ user.first_name | default(user.login) }}",
                 "body_template": "{% if params.top_genres is defined %}{{ params.top_genres | join(', ') }}"
                                  "{% else %}none{% endif %} <{{ params.rule_code }}>", "body_format": "html"},
           "t2": {"subject_template": "{{ params.missing }}", "body_template": "x", "body_format": "text"}}
    rows = messaging.render_messages(recipients, tpl).collect()
    # values are escaped in an HTML body, the template's own markup is not
    assert (rows[0].subject, rows[0].body) == ("Hi neo", "Drama, Action <a&amp;b>")
    assert (rows[1].subject, rows[1].body) == ("Hi Ann", "none <w>")
    assert rows[2].render_error == "undefined variable" and rows[2].body is None
    with pytest.raises(templates.TemplateError):
        templates.compile_template("{{ user.name | upper }}")


def test_merge_params_user_keys_win(spark):
    df = spark.createDataFrame([({"a": "1", "b": "2"}, {"b": "3"})], "base map<string,string>, mine map<string,string>")
    assert df.select(messaging.merge_params(F.col("base"), F.col("mine"))).first()[0] == {"a": "1", "b": "3"}


def test_rejected_rating_changes_are_quarantined(spark):
    changes = spark.createDataFrame(
        [(1, ts("2026-09-01 00:00:00"), "rating", "put", "u", "f", 11), (2, ts("2026-09-01 00:01:00"), "rating", "put",
                                                                        "u", "f", 7),
         (3, ts("2026-09-01 00:02:00"), "rating", "put", "u", "f", None)],
        "change_id long, changed_at timestamp, entity string, op string, user_id string, film_id string, score short")
    assert sorted(r.change_id for r in community.rejected_rating_changes(changes).collect()) == [1, 3]
    assert [(r.score, r.created_at) for r in community.apply_ratings(changes).collect()] == \
        [(7, ts("2026-09-01 00:01:00"))]


def test_claims_are_logged_once_per_message(spark):
    ob = spark.createDataFrame(
        [("m1", "pending", None, ts("2026-11-01 00:00:00")), ("m2", "pending", ts("2026-11-20 00:00:00"),
                                                            ts("2026-11-01 00:00:00")),
         ("m3", "sent", None, ts("2026-10-01 00:00:00")), ("m4", "pending", ts("2026-11-10 00:00:00"),
                                                          ts("2026-10-01 00:00:00"))],
        "id string, status string, next_attempt_at timestamp, created_at timestamp")
    claimed = messaging.claim_messages(ob, "2026-11-15 00:00:00", n=5)
    assert [r.id for r in claimed.orderBy("due_at").collect()] == ["m1", "m4"]
    log = messaging.claim_log(claimed, "worker-1", "2026-11-15 00:00:00").collect()
    assert sorted(r.message_id for r in log) == ["m1", "m4"] and {r.operation for r in log} == {"claim"}


def test_numbering_splits_a_hot_group_across_partitions(spark):
    rows = [("hot", i % 97, i) for i in range(3000)] + [(f"u{i}", i % 5, i) for i in range(200)]
    df = spark.createDataFrame(rows, "user_id string, score int, id int")
    order = [F.col("score").desc(), F.col("id").asc()]
    got = number_within(df, ["user_id"], order, total="total", partitions=9)
    expected = df.withColumn("pos", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)).cast("bigint")) \
        .withColumn("total", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
    assert sorted(got.select("user_id", "id", "pos", "total").collect()) == \
        sorted(expected.select("user_id", "id", "pos", "total").collect())


def test_gap_segments_match_a_sequential_scan(spark):
    import random

    rnd = random.Random(7)
    rows, t = [], 0
    for i in range(2000):
        t += rnd.choice([1, 5, 20, 59, 60, 61, 300])
        rows.append(("hot", "k", datetime(2026, 9, 1) + timedelta(seconds=t), i))
    rows += [("cold", "k", datetime(2026, 9, 1), 5000)]
    df = spark.createDataFrame(rows, "a string, b string, t timestamp, off long")
    got = {r.off: r.segment for r in gap_segments(df, ["a", "b"], "t", "off", 60, partitions=11).collect()}
    expected, start, prev = {}, None, None
    for a, b, ts_, off in rows[:-1]:
        sec = ts_.timestamp()
        if prev is None or sec - prev >= 60:
            start = sec
        expected[off], prev = start, sec
    expected[5000] = datetime(2026, 9, 1).timestamp()
    assert {k: round(v, 3) for k, v in got.items()} == {k: round(v, 3) for k, v in expected.items()}


def test_running_values_split_a_hot_key(spark):
    rows = [("hot" if i % 4 else None, i, (i % 7 == 0) if i % 3 == 0 else None) for i in range(4000)]
    df = spark.createDataFrame(rows, "k string, t long, flag boolean")
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select("k", "t", F.last("flag", ignorenulls=True).over(w).alias("last_flag"),
                         F.sum(F.coalesce(F.col("flag").cast("int"), F.lit(0))).over(w).alias("total")).collect()
    got = running_total(running_last(df, ["k"], ["t"], {"last_flag": F.col("flag")}, partitions=13),
                        ["k"], ["t"], F.col("flag").cast("int"), "total", partitions=5)
    assert sorted(got.select("k", "t", "last_flag", "total").collect(), key=lambda r: r.t) == \
        sorted(expected, key=lambda r: r.t)


def test_numbers_within_split_groups_equal_a_plain_window(spark):
    df = spark.createDataFrame([("hot" if i % 3 else "x", i) for i in range(500)], "k string, t long")
    plain = df.select("k", "t", F.row_number().over(Window.partitionBy("k").orderBy(F.col("t").desc())).alias("pos"),
                      F.count("*").over(Window.partitionBy("k")).alias("total"))
    split = number_within(df, ["k"], [F.col("t").desc()], total="total", partitions=5).select("k", "t", "pos", "total")
    assert sorted(split.collect()) == sorted(plain.collect())


def test_a_cluster_needs_a_checkpoint_folder():
    from types import SimpleNamespace

    from reelpulse.sources.store import checkpoint_root

    context = SimpleNamespace(master="spark://made-up:7077", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_all_users_tasks_expand_to_every_known_user(spark):
    users = spark.createDataFrame([("u1", "a@example.test"), ("u2", None), ("u3", "c@example.test")],
                                  "id string, email string")
    listed = spark.createDataFrame([("t1", "u1"), ("t1", "u1"), ("t1", "ghost")], "task_id string, user_id string")
    everyone = spark.createDataFrame([("t2",)], "task_id string")
    got = messaging.expand_recipients(listed, users, ["task_id"], "email", all_users_tasks=everyone)
    assert sorted((r.task_id, r.user_id) for r in got.collect()) == [("t1", "u1"), ("t2", "u1"), ("t2", "u3")]


def test_snapshot_sync_replaces_the_target_whole(spark, tmp_path):
    from reelpulse.sources.snapshots import ParquetSource, sync_snapshot
    from reelpulse.sources.store import VersionedDataset

    src = str(tmp_path / "genre")
    spark.createDataFrame([("g1", "Drama")], "id string, name string").write.parquet(src)
    target = str(tmp_path / "dim_genres")
    sync_snapshot(spark, ParquetSource(src), dimensions.dim_genres, target)
    spark.createDataFrame([("g1", "Drama"), ("g2", "Comedy")], "id string, name string").write.mode("overwrite") \
        .parquet(src)
    sync_snapshot(spark, ParquetSource(src), dimensions.dim_genres, target)
    assert VersionedDataset(spark, target).versions() == [1, 2]
    assert sorted(r.genre_id for r in VersionedDataset(spark, target).read().collect()) == ["g1", "g2"]


def test_tracking_links_decode_like_form_data(spark):
    import replays

    user = "0459c98f-2319-4b73-9428-0e64be3cf490"
    uris = [f"/ugc/email/click?rule=win%zzback&user={user}&run=r1",            # malformed escape kept as written
            f"/ugc/email/click?rule=a+b&user={user.replace('-', '%2D')}",     # '+' is a space; encoded dashes
            f"/ugc/email/click?rule=&user={user}", "/ugc/email/click?rule=x&user=not-a-uuid",
            f"/ugc/email/click?rule=%D0%BF&user={user.upper()}&run=%"]       # Cyrillic; a lone '%'
    access = spark.createDataFrame(
        [(i, datetime(2026, 11, 1, 0, 0, i), "GET", u, 200) for i, u in enumerate(uris)],
        "log_offset long, event_time timestamp, request_method string, request_uri string, status int")
    got = {r.request_id: (r.user_id, r.rule_code, r.client_time) for r in ingest.email_clicks(access).collect()}
    assert got == replays.email_click_ids([r.asDict() for r in access.collect()])
    assert {v[1] for v in got.values()} == {"win%zzback", "a b", "п"}
