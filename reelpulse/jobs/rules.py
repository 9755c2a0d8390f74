"""Jobs that run audience rules against the send history and keep the history."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions import times
from reelpulse.jobs import viewing
from reelpulse.plans import dimensions, marts, rules, staff, workers
from reelpulse.sources import store
from reelpulse.sources.tables import Tables

AS_OF = times.DEFAULT_AS_OF

# The win-back rule written as analyst SQL over the marts (parameter :as_of).
WINBACK_RULE_SQL = """
SELECT a.user_id, to_json(named_struct('top_genres', g.top_genres)) AS context
FROM user_activity a JOIN user_top_genres g ON a.user_id = g.user_id
WHERE a.was_active_last_month AND a.last_watch_at < :as_of - INTERVAL 7 DAYS
"""

WINBACK = rules.Rule(code="winback_7d", sql=WINBACK_RULE_SQL, cap_days=30, max_users=rules.DEFAULT_MAX_USERS)


def rule_tables(spark: SparkSession, folder: str, as_of=AS_OF) -> dict[str, DataFrame]:
    """Views a rule may query: the event table, dimensions, marts and the send log."""
    t = Tables(spark, folder)
    cal = dimensions.dim_date(spark)
    views = {
        "user_events": t.user_events,
        "dim_films": dimensions.dim_films(t.film_work, t.genre_film_work, t.genre, as_of),
        "dim_users": dimensions.dim_users(t.app_users),
        "dim_genres": dimensions.dim_genres(t.genre),
        "dim_date": cal,
        "dispatch_log": t.dispatch_log,
    }
    views.update(marts.all_marts(t.user_events, t.app_users, t.genre_film_work, t.genre, t.dispatch_log, cal, as_of))
    return views


def rule_audience(spark: SparkSession, folder: str, sql: str = WINBACK_RULE_SQL, as_of=AS_OF) -> DataFrame:
    return rules.rule_audience(spark, sql, rule_tables(spark, folder, as_of), as_of)


def _winback_contexts(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return viewing.winback_audience(spark, folder, as_of).select("user_id", "context")


def cap_per_rule(spark: SparkSession, folder: str, rule_code: str = "winback_7d", days=30, as_of=AS_OF) -> DataFrame:
    audience = _winback_contexts(spark, folder, as_of)
    return rules.cap_per_rule(audience, Tables(spark, folder).dispatch_log, rule_code, days, as_of)


def cap_per_day(spark: SparkSession, folder: str, limit=3, as_of="2026-11-30 15:00:00") -> DataFrame:
    audience = _winback_contexts(spark, folder, as_of)
    return rules.cap_per_day(audience, Tables(spark, folder).dispatch_log, limit, as_of)


def capped_winback(spark: SparkSession, folder: str, as_of=AS_OF, max_users: int = rules.DEFAULT_MAX_USERS) -> DataFrame:
    history = Tables(spark, folder).dispatch_log
    audience = _winback_contexts(spark, folder, as_of)
    capped = rules.cap_per_day(rules.cap_per_rule(audience, history, "winback_7d", 30, as_of), history, 3, as_of)
    return rules.limit_audience(capped, max_users)


def limit_audience(spark: SparkSession, folder: str, max_users: int = rules.DEFAULT_MAX_USERS) -> DataFrame:
    return capped_winback(spark, folder, AS_OF, max_users)


def run_alert_rule(spark: SparkSession, folder: str, run_id: str = "winback_7d-2026-12-01", as_of=AS_OF,
                   dry_run: bool = False, store_root: str | None = None) -> DataFrame:
    """Run the win-back rule end to end; sends and the task go to ``store_root``.

    Without ``store_root`` each call uses a new folder under the checkpoint
    root, so a call is one first run of ``run_id``.
    """
    t = Tables(spark, folder)
    root = store_root or store.fresh_folder(spark, "dispatch")
    history = rules.DispatchStore(spark, root, base=t.dispatch_log)
    audience = lambda: rules.rule_audience(spark, WINBACK.sql, rule_tables(spark, folder, as_of), as_of)
    record = rules.run_rule(spark, WINBACK, audience, history, run_id, as_of, dry_run, seconds=rules.RULE_SECONDS)
    rules.RunLog(spark, root).append(record)
    return record.select("rule_code", "matched_users", "after_cap_users", "dispatched_users", "status")


# The rules that are run in turn, with the query for each one's audience.
SCHEDULED_RULES = (
    (rules.Rule(code="winback_7d", cap_days=30), viewing.winback_audience),
    (rules.Rule(code="segment_trend", cap_days=7), viewing.segment_trend_audience),
    (rules.Rule(code="weekend_burst", cap_days=14), viewing.weekend_burst_audience),
    (rules.Rule(code="dropoff_new_release", cap_days=None), viewing.dropoff_audience),
)


def scheduled_audience(spark: SparkSession, folder: str, query: Callable, as_of) -> DataFrame:
    """The result of ``query`` with all but the user id as JSON context, unless it has one; a user may have several rows."""
    audience = query(spark, folder, as_of)
    if "context" in audience.columns:
        return audience.select("user_id", "context")
    return audience.select("user_id", F.to_json(F.struct(*[c for c in audience.columns if c != "user_id"])).alias("context"))


def run_scheduled_rules(spark: SparkSession, folder: str, run_id: str = "scheduled-2026-11-30", as_of="2026-11-30 15:00:00",
                        daily_limit=rules.DEFAULT_DAILY_LIMIT, store_root: str | None = None, scheduled=SCHEDULED_RULES) -> DataFrame:
    """Run all scheduled rules in turn; each one's sends count for the caps of those after it.

    Sends, tasks and run records go to ``store_root``, by default a new folder
    under the checkpoint root. A rule that fails is recorded and the next one runs.
    A retry of ``run_id`` adds nothing.
    """
    root = store_root or store.fresh_folder(spark, "dispatch")
    history = rules.DispatchStore(spark, root, base=Tables(spark, folder).dispatch_log)
    records = [rules.run_rule(spark, rule, partial(scheduled_audience, spark, folder, query, as_of), history, run_id, as_of, daily_limit=daily_limit)
               for rule, query in scheduled]
    record = reduce(DataFrame.unionByName, records)
    rules.RunLog(spark, root).append(record)
    return record.select("rule_code", "matched_users", "after_cap_users", "dispatched_users")


def preview_tables(spark: SparkSession, folder: str, as_of=AS_OF) -> dict[str, DataFrame]:
    """Views for the previews. Their joins are never broadcast: each of many rules would send the same users through the driver."""
    t = Tables(spark, folder)
    views = {"user_events": t.user_events, "dim_users": dimensions.dim_users(t.app_users), "mv_user_activity": store.materialize(marts.user_activity(t.user_events, as_of))}
    return {name: view.hint("merge") for name, view in views.items()}


def preview_rules(spark: SparkSession, folder: str, as_of="2026-11-30 15:00:00", samples: int = 10, seconds: float = rules.RULE_SECONDS,
                  daily_limit=rules.DEFAULT_DAILY_LIMIT, store_root: str | None = None) -> DataFrame:
    """Whom every active stored rule would reach, before and after the caps, with a few user ids; nothing is sent.

    Each rule's SQL runs for at most ``seconds``. The runs are recorded as dry runs,
    with their errors, in ``store_root``.
    """
    t = Tables(spark, folder)
    started = datetime.now(UTC)
    active = staff.rule_definitions(t.staff_settings).filter("status = 'active'").select("rule_id", "code", "cap_days", "max_users")
    texts = staff.of_kind(t.staff_settings, "rule").select(F.col("id").alias("rule_id"), "sql_query").distinct()
    stored = active.join(texts, "rule_id").dropDuplicates(["rule_id"]).orderBy("code", "rule_id").collect()  # one row per rule that staff keep
    tables = preview_tables(spark, folder, as_of)
    found = []
    for r in stored:
        rule = rules.Rule(code=r.code, rule_id=r.rule_id, cap_days=r.cap_days, max_users=r.max_users)
        found.append(rules.preview_rule(spark, rule, partial(rules.rule_audience, spark, r.sql_query, tables, as_of), t.dispatch_log, as_of, samples, daily_limit, seconds))
    runs = [(f"preview-{uuid.uuid4()}", rule_id, code, started, datetime.now(UTC), None, matched, left, 0, None, status, error, True)
            for (rule_id, code, status, matched, left, _), error in found]
    rules.RunLog(spark, store_root or store.fresh_folder(spark, "previews")).append(spark.createDataFrame(runs, rules.RUN_SCHEMA))
    return spark.createDataFrame([row for row, _ in found], rules.PREVIEW_SCHEMA)


def commit_dispatch(spark: SparkSession, folder: str, run_id: str = "winback_7d-2026-12-01", as_of=AS_OF,
                    store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    root = store_root or store.fresh_folder(spark, "dispatch")
    history = rules.DispatchStore(spark, root, base=t.dispatch_log)
    return history.commit(capped_winback(spark, folder, as_of), WINBACK, run_id, as_of)


def expire_dispatch_history(spark: SparkSession, folder: str, as_of="2027-01-15 00:00:00", days: int = 90,
                            store_root: str | None = None) -> DataFrame:
    """Store the history by week, drop the expired weeks' folders, report rows per week."""
    history = Tables(spark, folder).dispatch_log
    root = store_root or store.fresh_folder(spark, "dispatch_weeks")
    weekly = rules.WeeklyHistory(spark, root)
    weekly.write(history)
    weekly.expire(as_of, days)
    return rules.expire_report(history, as_of, days)


def purge_rules(spark: SparkSession, folder: str, codes=("legacy_digest",)) -> DataFrame:
    """Store the send log, rule definitions and runs without those of the given rules; return the sends kept."""
    t = Tables(spark, folder)
    kept = rules.purge_rules(t.dispatch_log, list(codes), staff.of_kind(t.staff_settings, "rule"), workers.rule_runs(t.worker_log))
    store.replace_stored(kept.rules, "rules")
    store.replace_stored(kept.runs, "rule_runs")
    return store.replace_stored(kept.history, "dispatch_log")


def refresh_marts(spark: SparkSession, folder: str, as_of=AS_OF, store_root: str | None = None) -> DataFrame:
    """Recompute and store the six marts; report each mart's row count from what was written."""
    t = Tables(spark, folder)
    root = store_root or f"{store.checkpoint_root(spark)}/stored"
    recent = store.materialize(marts.trailing_views(t.user_events, as_of))
    built = marts.all_marts(t.user_events, t.app_users, t.genre_film_work, t.genre, t.dispatch_log,
                            dimensions.dim_date(spark), as_of, recent=recent)
    counts = []
    for name in marts.MART_NAMES:
        ds = store.VersionedDataset(spark, f"{root}/{name}")
        path = ds.write(built[name])
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "mart string, rows bigint")
