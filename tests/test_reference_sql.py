"""Each job equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

import oracle
from reelpulse.jobs import viewing as vw
from reelpulse.plans import audience_habits

ORDERED = {"hourly_views", "message_report"}


def test_someone_who_has_seen_most_films_is_counted(spark, sf001, monkeypatch):
    monkeypatch.setattr(audience_habits, "PAIRED_FILMS", 7)
    assert oracle.diff(vw.also_watched_films(spark, sf001), oracle.duck(sf001), audience_habits.ALSO_WATCHED_FILMS_SQL) is None
