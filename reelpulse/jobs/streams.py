"""Streaming jobs run to completion over the tables of a folder.

Each call starts the stream with an ``availableNow`` trigger in a new folder
under the checkpoint root, waits for it to drain, and returns what the sink
stored, read back. In production the same functions run with interval
triggers against live sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.plans import ingest, logs
from reelpulse.sources import store
from reelpulse.sources.tables import Tables, table_path
from reelpulse.streaming import jobs as streaming


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    Tables(spark, folder)
    root = store.fresh_folder(spark, "ingest_event_stream")
    query, table = streaming.ingest_event_stream(spark, table_path(folder, "event_messages"), root)
    _run(query)
    out = table.read()
    if out is None:
        return spark.createDataFrame([], ingest.decode_events(Tables(spark, folder).event_messages)
                                     .select(*ingest.EVENT_COLUMNS).schema)
    return out.select(*ingest.EVENT_COLUMNS)


def stream_film_watch_hourly(spark: SparkSession, folder: str) -> DataFrame:
    Tables(spark, folder)
    root = store.fresh_folder(spark, "stream_film_watch_hourly")
    query, mart = streaming.stream_film_watch_hourly(spark, table_path(folder, "user_events"), root)
    _run(query)
    return mart.read()


def stream_rule_conversion(spark: SparkSession, folder: str) -> DataFrame:
    Tables(spark, folder)
    root = store.fresh_folder(spark, "stream_rule_conversion")
    query, conv = streaming.stream_rule_conversion(spark, table_path(folder, "dispatch_log"),
                                                   table_path(folder, "user_events"), root)
    _run(query)
    return conv.read()


def ship_container_logs(spark: SparkSession, folder: str) -> DataFrame:
    Tables(spark, folder)
    root = store.fresh_folder(spark, "ship_container_logs")
    query, out = streaming.ship_container_logs(spark, table_path(folder, "container_logs"), root)
    _run(query)
    return spark.read.parquet(out).select("log_offset", "service", "event_time", "log_date", "log_data",
                                          "remote_addr", "status", "message")


def stream_flag_rate_limited(spark: SparkSession, folder: str) -> DataFrame:
    Tables(spark, folder)
    root = store.fresh_folder(spark, "stream_flag_rate_limited")
    query, out = streaming.stream_flag_rate_limited(spark, table_path(folder, "container_logs"), root)
    _run(query)
    return spark.read.parquet(out).select(*[f.name for f in logs.RATE_FLAG_SCHEMA.fields])
