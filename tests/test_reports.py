"""Contents of reports and lookups over small tables made up for the tests."""

from __future__ import annotations

from datetime import datetime

import oracle
import pytest

from reelpulse.jobs import rules as rule_jobs
from reelpulse.jobs import viewing
from reelpulse.plans import accounts, catalog, dimensions, logs, marts, messaging
from reelpulse.sources.store import VersionedDataset


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sample_is_repeatable_and_depends_on_the_seed(spark):
    users = spark.range(500).selectExpr("cast(id as string) id", "id * 2 twice")
    first = rows(accounts.sample_rows(users, 50, seed=1))
    assert len(set(first)) == 50 and set(first) <= set(rows(users))
    assert first == rows(accounts.sample_rows(users.repartition(7), 50, seed=1))
    assert first != rows(accounts.sample_rows(users, 50, seed=2))
    assert rows(accounts.sample_rows(users, 1000)) == rows(users)


def test_film_details_rename_ids_and_names(spark):
    named = "array<struct<id:string,name:string>>"
    docs = spark.createDataFrame([("f1", "Orchard", None, 7.5, [("g1", "Drama")], [("p1", "Ada Marsh")], [], [("p2", "Lev Orlov")]),
                                  ("f2", "Copper River", "x", None, [], [], [], [])],
                                 f"id string, title string, description string, imdb_rating double, genres {named}, actors {named}, "
                                 f"writers {named}, directors {named}")
    wanted = spark.createDataFrame([("f1",), ("f1",), ("unknown",)], "id string")
    got = [r.asDict(recursive=True) for r in catalog.film_details(docs, wanted).collect()]
    assert got == [{"uuid": "f1", "title": "Orchard", "imdb_rating": 7.5, "description": None,
                    "genres": [{"uuid": "g1", "name": "Drama"}], "actors": [{"uuid": "p1", "full_name": "Ada Marsh"}],
                    "writers": [], "directors": [{"uuid": "p2", "full_name": "Lev Orlov"}]}]
    assert catalog.film_details(docs).count() == 2


def test_upsert_replaces_by_id_and_rejects_unknown_fields(spark):
    stored = spark.createDataFrame([("a", "Old"), ("b", "Kept")], "id string, title string")
    incoming = spark.createDataFrame([("a", "New"), ("c", None)], "id string, title string")
    assert set(rows(catalog.upsert_documents(stored, incoming))) == {("a", "New"), ("b", "Kept"), ("c", None)}
    with pytest.raises(ValueError, match="colour"):
        catalog.upsert_documents(stored, incoming.selectExpr("id", "title", "'red' colour"))


def test_audit_keeps_repeated_sends_and_drops_unknown_rules(spark):
    at = datetime(2026, 9, 1)
    sends = spark.createDataFrame([("1", "u", at, "email"), ("1", "u", at, "email"), ("9", "u", at, "ws")],
                                  "rule_id string, user_id string, sent_at timestamp, channel string")
    defs = spark.createDataFrame([("1", "winback"), ("2", "trend")], "id string, code string")
    assert rows(dimensions.dispatch_audit(sends, defs)) == [("winback", "1", "u", at, "email")] * 2


def test_task_report_names_the_template(spark):
    tasks = spark.createDataFrame([("t1", "Morning", "m1"), ("t2", "Lost", "m9")], "id string, name string, template_id string")
    templates = spark.createDataFrame([("m1", "welcome", "Welcome letter")], "id string, code string, name string")
    got = [r.asDict() for r in messaging.task_report(tasks, templates).collect()]
    assert got == [{"id": "t1", "name": "Morning", "template_id": "m1", "template_code": "welcome", "template_name": "Welcome letter"}]


def test_approximate_latency_stays_near_the_exact_ranks(spark):
    values = spark.range(20_000).selectExpr("if(id % 2 = 0, 'api', 'auth') service", "cast(id as double) value")
    for r in logs.approx_latency_summary(values).collect():
        assert r.n == 10_000
        for got, share in ((r.p50, 0.5), (r.p95, 0.95), (r.p99, 0.99)):
            assert abs(got - share * 20_000) <= 2 * 20_000 / 1000


def test_refreshed_marts_equal_those_built_alone(spark, sf0001, tmp_path):
    root = str(tmp_path)
    counts = dict(rows(rule_jobs.refresh_marts(spark, sf0001, store_root=root)))
    assert set(counts) == set(marts.MART_NAMES)
    for name in marts.MART_NAMES:
        stored = VersionedDataset(spark, f"{root}/{name}").read()
        assert stored.count() == counts[name]
        assert oracle.diff_frames(stored, getattr(viewing, name)(spark, sf0001)) is None, name
