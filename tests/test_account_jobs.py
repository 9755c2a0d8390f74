"""Jobs over recorded logins, sessions, links and deliveries agree with each other and with the records."""

from __future__ import annotations

import os

import duckdb

from reelpulse.jobs import accounts
from reelpulse.sources.store import checkpoint_root


def records(folder, query):
    return duckdb.sql(query.replace("account_records", f"'{folder}/account_records.parquet'")).fetchall()


def test_logins_are_stored_by_year_and_paged(spark, sf001):
    page = accounts.login_history(spark, sf001, limit=2, offset=1)
    expected = records(sf001, """SELECT id, pos FROM (SELECT id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id) pos
                                 FROM account_records WHERE kind = 'login') WHERE pos IN (2, 3)""")
    assert sorted((r.id, r.pos) for r in page.collect()) == sorted(expected)
    stored = f"{checkpoint_root(spark)}/stored/logins"
    newest = os.path.join(stored, max(os.listdir(stored)))
    assert {n for n in os.listdir(newest) if n.startswith("year=")} == {"year=2025", "year=2026"}


def test_identities_resolve_by_the_links_known_then(spark, sf001):
    at = "2026-07-01 00:00:00"
    got = {(r.provider, r.provider_user_id): r.outcome for r in accounts.resolve_identities(spark, sf001, at).collect()}
    linked = records(sf001, f"SELECT provider, provider_user_id FROM account_records WHERE kind = 'link' AND created_at <= TIMESTAMPTZ '{at}+00'")
    assert {k for k, outcome in got.items() if outcome == "linked"} == set(linked)
    assert len(got) == len(records(sf001, "SELECT DISTINCT provider, provider_user_id FROM account_records WHERE kind = 'link'"))
