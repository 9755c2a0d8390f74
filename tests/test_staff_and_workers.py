"""Staff settings, delivery attempts, load reconciliation and stored results on rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelpulse.jobs import events, outbox, viewing
from reelpulse.plans import ingest, workers
from reelpulse.sources.store import VersionedDataset, checkpoint_root, replace_stored
from reelpulse.sources.tables import Tables


def replayed(log, messages):
    """Delivery results by walking through the attempts in order."""
    state = {m.id: [m.status, m.attempts, m.channel == "email" and not m.recipient_address] for m in messages}
    out = {}
    for a in sorted({r.record_id: r for r in log if r.kind == "delivery" and r.message_id in state}.values(), key=lambda r: (r.recorded_at, r.record_id)):
        s = state[a.message_id]
        result = "ignored"
        if s[0] not in ("sent", "dead"):
            s[1] += 1
            result = "dead" if s[2] else "sent" if a.succeeded else "dead" if s[1] >= 5 else "retry"
            s[0] = result if result != "retry" else s[0]
        wait = 30 * 2 ** s[1] if result == "retry" else None
        out[a.record_id] = (a.message_id, s[1], result, wait and a.recorded_at.timestamp() + wait)
    return out


def test_delivery_results_equal_a_replay(spark, sf0001, odd):
    for folder in (sf0001, odd):
        t = Tables(spark, folder)
        got = {r.attempt_id: (r.message_id, r.attempt_number, r.result, r.retry_at and r.retry_at.timestamp())
               for r in workers.delivery_results(t.worker_log, t.outbox_messages).collect()}
        assert got and got == replayed(t.worker_log.collect(), t.outbox_messages.collect())


def test_load_is_reconciled_and_complete_after_a_backfill(spark, sf0001):
    t = Tables(spark, sf0001)
    got = events.reconcile_event_load(spark, sf0001).collect()
    assert all(r.records == r.rejected + r.repeated + r.loaded + r.missing and r.repeated >= 0 for r in got)
    assert sum(r.records for r in got) == t.event_messages.count()
    assert sum(r.rejected for r in got) == ingest.validate_events(t.event_messages).filter("NOT accepted").count()
    assert sum(r.loaded + r.missing for r in got) == ingest.dedup_events(ingest.decode_events(t.event_messages)).count()
    after = ingest.reconcile_event_load(t.event_messages, events.backfill_user_events(spark, sf0001))
    assert after.agg(F.sum("missing")).first()[0] == 0


def test_stored_results_are_replaced_whole(spark, sf0001, tmp_path):
    root = str(tmp_path)
    assert replace_stored(spark.range(3), "numbers", root).count() == 3
    assert replace_stored(spark.range(1), "numbers", root).count() == 1
    assert VersionedDataset(spark, f"{root}/numbers").read().count() == 1
    sizes = {r.snapshot: r.rows for r in viewing.sync_snapshots(spark, sf0001).collect()}
    assert sizes["dim_users"] == Tables(spark, sf0001).app_users.count() and sizes["dim_date"] == 4018


def test_claims_and_daily_logs_are_stored(spark, sf0001):
    claimed = {r.id for r in outbox.claim_messages(spark, sf0001).collect()}
    stored = VersionedDataset(spark, f"{checkpoint_root(spark)}/stored/outbox_messages").read()
    assert claimed and claimed <= {r.id for r in stored.filter("status = 'queued'").collect()}
    assert stored.count() == Tables(spark, sf0001).outbox_messages.count()
    days = events.write_daily_logs(spark, sf0001).collect()
    assert sum(r.rows for r in days) == Tables(spark, sf0001).container_logs.count()
