"""Jobs over raw event topics, the event table and container logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.plans import ingest, logs
from reelpulse.sources.store import fresh_folder, replace_stored
from reelpulse.sources.tables import Tables


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's verdict, stored as ``checked_events`` together with the rejected records."""
    checked = replace_stored(ingest.checked_records(Tables(spark, folder).event_messages), "checked_events")
    return checked.select("msg_offset", "topic", "accepted", "reject_reason")


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.decode_events(Tables(spark, folder).event_messages)


def load_error_report(spark: SparkSession, folder: str, max_errors: int = 1000) -> DataFrame:
    return ingest.load_error_report(Tables(spark, folder).event_messages, max_errors)


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    out = ingest.dedup_events(ingest.decode_events(Tables(spark, folder).event_messages))
    return out.select("request_id", "event_type", "msg_offset", "user_id", "client_time", "film_id",
                      "progress_seconds")


def backfill_user_events(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return replace_stored(ingest.backfill_user_events(t.user_events, t.event_messages), "user_events")


def reconcile_event_load(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.reconcile_event_load(t.event_messages, t.user_events)


def encode_events(spark: SparkSession, folder: str) -> DataFrame:
    return replace_stored(ingest.encode_events(Tables(spark, folder).user_events), "encoded_events")


def email_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.email_clicks(logs.parse_access_logs(ingest.click_lines(Tables(spark, folder).container_logs)))


def enrich_logs(spark: SparkSession, folder: str) -> DataFrame:
    return logs.enrich_logs(Tables(spark, folder).container_logs)


def parse_access_logs(spark: SparkSession, folder: str) -> DataFrame:
    return logs.parse_access_logs(Tables(spark, folder).container_logs)


def write_daily_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Store the lines in one folder per day and report what each day holds."""
    path = fresh_folder(spark, "daily_logs")
    logs.write_daily_logs(logs.shipped_logs(Tables(spark, folder).container_logs), path)
    return logs.daily_log_report(spark.read.parquet(path))


def latency_summary(spark: SparkSession, folder: str) -> DataFrame:
    return logs.latency_summary(logs.durations(Tables(spark, folder).container_logs))


def approx_latency_summary(spark: SparkSession, folder: str) -> DataFrame:
    return logs.approx_latency_summary(logs.durations(Tables(spark, folder).container_logs))


def flag_rate_limited(spark: SparkSession, folder: str, limit: int = 20, period_seconds: int = 60) -> DataFrame:
    return logs.flag_rate_limited(logs.parse_access_logs(Tables(spark, folder).container_logs), limit,
                                  period_seconds)
