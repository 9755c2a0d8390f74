"""Streaming jobs equal their batch counterparts, across two arrivals and a restart."""

from __future__ import annotations

import json
import os
import time

import oracle
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelpulse.jobs import streams
from reelpulse.plans import ingest, logs, marts
from reelpulse.sources.tables import Tables
from reelpulse.streaming import deltas
from reelpulse.streaming import jobs as streaming


def split_into_parts(spark, df, folder, key, parts=2):
    """Write ``df`` as separate Parquet files, returning their paths in arrival order."""
    paths = []
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(key)))
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def copy_in(spark, src, dst_folder, name):
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(os.path.join(dst_folder, name))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_stream_equals_batch_across_arrivals_and_restart(spark, sf0001, tmp_path):
    msgs = Tables(spark, sf0001).event_messages
    parts = split_into_parts(spark, msgs, str(tmp_path / "parts"), "msg_offset")
    source = str(tmp_path / "source")
    root = str(tmp_path / "job")
    copy_in(spark, parts[0], source, "")
    q, table = streaming.ingest_event_stream(spark, source, root)
    run(q)
    copy_in(spark, parts[1], source, "")
    q, table = streaming.ingest_event_stream(spark, source, root)
    run(q)
    # a restart with nothing new changes nothing
    q, table = streaming.ingest_event_stream(spark, source, root)
    run(q)
    got = table.read().select(*ingest.EVENT_COLUMNS)
    expected = ingest.dedup_events(ingest.decode_events(msgs)).select(*ingest.EVENT_COLUMNS)
    assert oracle.diff_frames(got, expected) is None
    quarantined = table.quarantine.read().count()
    assert quarantined == ingest.validate_events(msgs).filter("NOT accepted").count()


def test_hourly_stream_accepts_late_events(spark, sf0001, tmp_path):
    events = Tables(spark, sf0001).user_events
    # arrival by ingestion time: the second part holds events days late for their hour
    parts = split_into_parts(spark, events, str(tmp_path / "parts"), "server_time")
    source, root = str(tmp_path / "source"), str(tmp_path / "job")
    for p in parts:
        copy_in(spark, p, source, "")
        q, store = streaming.stream_film_watch_hourly(spark, source, root)
        run(q)
    assert oracle.diff_frames(store.read(), marts.film_watch_hourly(events)) is None


def in_parts(spark, source, folder, *names):
    """The tables of ``source`` as folders of several files; returns the folder that holds them."""
    for name in names:
        Tables(spark, source).table(name).repartition(3).write.parquet(os.path.join(str(folder), f"{name}.parquet"))
    return str(folder)


def test_shipped_logs_of_a_table_in_parts(spark, sf0001, tmp_path):
    folder = in_parts(spark, sf0001, tmp_path / "tables", "container_logs")
    expected = logs.shipped_logs(Tables(spark, sf0001).container_logs)
    got = streams.ship_container_logs(spark, folder)
    assert oracle.diff_frames(got, expected.select(*got.columns)) is None


def test_hourly_stream_of_a_table_in_parts(spark, sf0001, tmp_path):
    folder = in_parts(spark, sf0001, tmp_path / "tables", "user_events")
    assert oracle.diff_frames(streams.stream_film_watch_hourly(spark, folder), marts.film_watch_hourly(Tables(spark, sf0001).user_events)) is None


def test_ingest_stream_of_a_table_in_parts(spark, sf0001, tmp_path):
    folder = in_parts(spark, sf0001, tmp_path / "tables", "event_messages")
    expected = ingest.dedup_events(ingest.decode_events(Tables(spark, sf0001).event_messages)).select(*ingest.EVENT_COLUMNS)
    assert oracle.diff_frames(streams.ingest_event_stream(spark, folder), expected) is None


def test_conversion_stream_of_tables_in_parts(spark, sf0001, tmp_path):
    t, folder = Tables(spark, sf0001), in_parts(spark, sf0001, tmp_path / "tables", "dispatch_log", "user_events")
    assert oracle.diff_frames(streams.stream_rule_conversion(spark, folder), marts.rule_conversion(t.dispatch_log, t.user_events)) is None


def test_rate_flag_stream_of_a_table_in_parts(spark, sf0001, tmp_path):
    folder = in_parts(spark, sf0001, tmp_path / "tables", "container_logs")
    expected = logs.flag_rate_limited(logs.parse_access_logs(Tables(spark, sf0001).container_logs))
    assert oracle.diff_frames(streams.stream_flag_rate_limited(spark, folder), expected) is None


def test_conversion_stream_equals_batch(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    q, store = streaming.stream_rule_conversion(spark, os.path.join(sf0001, "dispatch_log.parquet"),
                                                os.path.join(sf0001, "user_events.parquet"), str(tmp_path / "job"))
    run(q)
    assert oracle.diff_frames(store.read(), marts.rule_conversion(t.dispatch_log, t.user_events)) is None


def test_log_shipping_and_rate_flags_equal_batch(spark, sf0001, tmp_path):
    lines = Tables(spark, sf0001).container_logs
    q, out = streaming.ship_container_logs(spark, os.path.join(sf0001, "container_logs.parquet"), str(tmp_path / "a"))
    run(q)
    shipped = spark.read.parquet(out).select(*logs.shipped_logs(lines).columns)
    assert oracle.diff_frames(shipped, logs.shipped_logs(lines)) is None
    assert all(n.startswith("log_date=") for n in os.listdir(out) if not n.startswith(("_", ".")))
    q, out = streaming.stream_flag_rate_limited(spark, os.path.join(sf0001, "container_logs.parquet"),
                                                str(tmp_path / "b"))
    run(q)
    flags = spark.read.parquet(out)
    assert oracle.diff_frames(flags, logs.flag_rate_limited(logs.parse_access_logs(lines))) is None


@pytest.mark.parametrize("limit", [2])
def test_stream_rate_state_keeps_open_windows_across_batches(spark, tmp_path, limit):
    lines = [(off, "movies-nginx", f'{ip} - - [{t}] "GET /x HTTP/1.1" 200 1 "-" "a" "-" r{off} -')
             for off, ip, t in [(1, "10.0.0.1", "01/Sep/2026:00:00:01 +0000"), (2, "10.0.0.1", "01/Sep/2026:00:00:02 +0000"),
                                (3, "10.0.0.1", "01/Sep/2026:00:00:03 +0000"), (4, "10.0.0.1", "01/Sep/2026:00:01:05 +0000")]]
    schema = "log_offset long, container_name string, message string"
    source, root = str(tmp_path / "src"), str(tmp_path / "job")
    frame = spark.createDataFrame(lines, schema).withColumn("ingested_at", F.current_timestamp()) \
        .withColumn("host", F.lit("h")).withColumn("stream", F.lit("stdout"))
    frame.filter("log_offset <= 2").coalesce(1).write.mode("append").parquet(source)
    run(streaming.stream_flag_rate_limited(spark, source, root, limit=limit)[0])
    frame.filter("log_offset > 2").coalesce(1).write.mode("append").parquet(source)
    q, out = streaming.stream_flag_rate_limited(spark, source, root, limit=limit)
    run(q)
    got = {r.log_offset: r.flagged for r in spark.read.parquet(out).collect()}
    assert got == {1: False, 2: False, 3: True, 4: False}


def test_stream_rate_window_outlasts_a_pause_in_arrival(spark, tmp_path):
    # lines made up for the test; each batch comes later than a whole period after the one before
    batches = [[(1, "10.0.0.1", 1), (2, "10.0.0.1", 2)], [(3, "10.0.0.2", 2)], [(4, "10.0.0.1", 3), (5, "10.0.0.1", 4)]]
    source, root = str(tmp_path / "src"), str(tmp_path / "job")
    for batch in batches:
        lines = [(off, "movies-nginx", f'{ip} - - [01/Sep/2026:00:00:0{s} +0000] "GET /x HTTP/1.1" 200 1 "-" "a" "-" r{off} -') for off, ip, s in batch]
        (spark.createDataFrame(lines, "log_offset long, container_name string, message string")
         .withColumns({"ingested_at": F.current_timestamp(), "host": F.lit("h"), "stream": F.lit("stdout")}).coalesce(1).write.mode("append").parquet(source))
        q, out = streaming.stream_flag_rate_limited(spark, source, root, limit=2, period_seconds=3)
        run(q)
        time.sleep(3.5)
    got = {r.log_offset: r.flagged for r in spark.read.parquet(out).collect()}
    assert got == {1: False, 2: False, 3: False, 4: True, 5: False}


def test_stream_rate_state_is_kept_in_groups_of_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streaming, "RATE_GROUPS", 8)
    # lines made up for the test: each address asks three times within a second
    line = F.format_string('10.0.%d.%d - - [01/Sep/2026:00:00:01 +0000] "GET /x HTTP/1.1" 200 1 "-" "a" "-" r -', F.expr("id % 300 div 100"), F.expr("id % 100"))
    (spark.range(900).select(F.col("id").alias("log_offset"), F.lit("movies-nginx").alias("container_name"), line.alias("message"), F.current_timestamp().alias("ingested_at"),
                             F.lit("h").alias("host"), F.lit("stdout").alias("stream")).write.parquet(str(tmp_path / "src")))
    q, out = streaming.stream_flag_rate_limited(spark, str(tmp_path / "src"), str(tmp_path / "job"), limit=2)
    run(q)
    assert {r.log_offset: r.flagged for r in spark.read.parquet(out).collect()} == {i: i >= 600 for i in range(900)}
    assert max(s["numRowsTotal"] for p in q.recentProgress for s in p["stateOperators"] if s["operatorName"] != "dedupe") <= 8


def test_conversion_stream_keeps_numeric_codes_as_text(spark, tmp_path):
    store = streaming.ConversionStore(spark, str(tmp_path))
    pairs = [("007", "u1", "sent"), ("7", "u1", "sent"), ("007", "u1", "clicked")]
    rows = spark.createDataFrame(pairs, "rule_code string, user_id string, kind string")
    store.apply_batch(streaming.distinct_parties(rows), 0)
    assert {tuple(r) for r in store.read().collect()} == {("007", 1, 1), ("7", 1, 0)}


def test_a_late_lower_offset_changes_nothing(spark, sf0001, tmp_path):
    table = streaming.KeyedEventTable(spark, str(tmp_path))
    accepted = ingest.split_records(Tables(spark, sf0001).event_messages)[0].select("topic", "msg_key", "value", "broker_time").limit(1).collect()
    one = spark.createDataFrame(accepted, "topic string, msg_key string, value string, broker_time timestamp")
    for batch, offset in enumerate((10, 5)):
        table.upsert_batch(one.withColumn("msg_offset", F.lit(offset).cast("long")), batch)
    assert [r.msg_offset for r in table.read().collect()] == [10]


# Topic records made up for the tests below.
def view(offset, request, day, progress=1):
    ident = f"00000000-0000-4000-8000-{request:012d}"
    value = {"request_id": ident, "user_id": ident, "film_id": ident, "progress_seconds": progress,
             "timestamp": f"2026-09-{day:02d}T10:00:00", "server_timestamp": f"2026-09-{day:02d}T10:00:01"}
    return offset, "views", ident, json.dumps(value)


def upsert(spark, table, batch_id, *records):
    rows = spark.createDataFrame(list(records), "msg_offset long, topic string, msg_key string, value string")
    table.upsert_batch(rows.withColumn("broker_time", F.current_timestamp()), batch_id)


def progress_by_request(rows):
    return {int(r.request_id[-12:]): (r.event_date, r.progress_seconds) for r in rows.collect()}


@pytest.mark.parametrize("compact_after", [1, 2, 100])
def test_event_table_keeps_the_latest_record_through_compaction(spark, tmp_path, compact_after):
    table = streaming.KeyedEventTable(spark, str(tmp_path), compact_after)
    upsert(spark, table, 0, view(1, 1, 1), view(2, 2, 1), view(3, 3, 2))
    upsert(spark, table, 1, view(10, 1, 5, 7), view(11, 4, 5))  # request 1 moves to another day
    upsert(spark, table, 2, view(4, 1, 3, 9), view(5, 5, 3), view(12, 2, 1, 8))  # two come late, one is outdated
    upsert(spark, table, 2, view(99, 1, 9, 99))  # a batch replayed after a restart
    upsert(spark, table, 3, (20, "views", None, "{"))  # nothing to accept
    expected = {1: ("2026-09-05", 7), 2: ("2026-09-01", 8), 3: ("2026-09-02", 1), 4: ("2026-09-05", 1), 5: ("2026-09-03", 1)}
    assert progress_by_request(table.read()) == expected
    within = table.read("2026-09-01", "2026-09-02")
    assert progress_by_request(within) == {k: v for k, v in expected.items() if k in (2, 3)}
    table.compact()
    assert progress_by_request(table.read()) == expected
    days = {f.split("event_date=")[1][:10] for f in table.read("2026-09-01", "2026-09-02").inputFiles()}
    assert days == {"2026-09-01", "2026-09-02"}
    assert table.quarantine.read().count() == 1


def test_hourly_counts_survive_compaction(spark, sf0001, tmp_path):
    events = Tables(spark, sf0001).user_events
    store = streaming.HourlyMartStore(spark, str(tmp_path), compact_after=2)
    for batch in range(3):
        store.apply_batch(events.filter(F.crc32("request_id") % 3 == batch), batch)
    store.apply_batch(events, 2)  # replayed
    assert oracle.diff_frames(store.read(), marts.film_watch_hourly(events)) is None


def test_conversion_counts_grow_by_newly_seen_users(spark, tmp_path):
    # sends and clicks made up for the test; a click may come before its send
    arrivals = [([("a", "u1")], [("a", "u2"), ("b", "u1")]), ([("a", "u2"), ("a", "u1"), (None, "u1")], [("a", "u1"), ("a", None)]),
                ([("a", "u3"), ("a", None)], [("a", "u1")])]
    sends, events = str(tmp_path / "sends"), str(tmp_path / "events")
    for sent, clicked in arrivals:
        (spark.createDataFrame(sent, "rule_code string, user_id string").coalesce(1).write.mode("append").parquet(sends))
        (spark.createDataFrame(clicked, "rule_code string, user_id string")
         .withColumns({"event_type": F.lit("recommendation"), "action": F.lit("clicked")}).coalesce(1).write.mode("append").parquet(events))
        q, store = streaming.stream_rule_conversion(spark, sends, events, str(tmp_path / "job"))
        run(q)
        expected = marts.rule_conversion(spark.read.parquet(sends), spark.read.parquet(events))
        assert oracle.diff_frames(store.read(), expected) is None


def test_replaced_commits_are_removed_and_others_stay(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(deltas, "KEPT_COMMITS", 1)
    table = deltas.BatchTable(spark, str(tmp_path))
    for batch in range(4):
        table.settle(spark.range(batch + 1), [""], batch)
    assert table.read().count() == 4
    assert len([n for n in os.listdir(tmp_path) if n.startswith("commit=")]) == 2
    assert deltas.BatchTable(spark, str(tmp_path)).manifest().number == 4
