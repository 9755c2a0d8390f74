"""Jobs over the notification outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.functions import times
from reelpulse.plans import messaging, workers
from reelpulse.sources.store import checkpoint_root, materialize, replace_stored
from reelpulse.sources.tables import Tables


def claim_messages(spark: SparkSession, folder: str, as_of="2026-11-15 00:00:00", n: int = 200, worker_id: str = "worker-1") -> DataFrame:
    """Claim messages, store the outbox with their new state, and log one entry for each."""
    messages = Tables(spark, folder).outbox_messages
    claimed = materialize(messaging.claim_messages(messages, as_of, n))
    replace_stored(messaging.apply_changes(messages, claimed), "outbox_messages")
    messaging.claim_log(claimed, worker_id, as_of).write.mode("append").parquet(f"{checkpoint_root(spark)}/stored/claim_log")
    return claimed


def requeue_stuck(spark: SparkSession, folder: str, as_of=times.DEFAULT_AS_OF) -> DataFrame:
    """Free stuck messages and store the outbox with their new state."""
    messages = Tables(spark, folder).outbox_messages
    freed = materialize(messaging.requeue_stuck(messages, as_of))
    replace_stored(messaging.apply_changes(messages, freed), "outbox_messages")
    return freed


def user_inbox(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    return messaging.user_inbox(Tables(spark, folder).outbox_messages, n)


def message_report(spark: SparkSession, folder: str) -> DataFrame:
    return messaging.message_report(Tables(spark, folder).outbox_messages)


def outbox_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return messaging.outbox_status_summary(Tables(spark, folder).outbox_messages)


def apply_delivery_results(spark: SparkSession, folder: str) -> DataFrame:
    """New state of the messages for which the workers recorded deliveries."""
    t = Tables(spark, folder)
    return messaging.apply_delivery_results(t.outbox_messages, workers.recorded_deliveries(t.worker_log))
