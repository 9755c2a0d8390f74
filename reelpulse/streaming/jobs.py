"""Structured Streaming jobs: event ingestion, the hourly mart, conversion, log shipping, rate flags.

Sources are file streams over Parquet folders (a message bus source plugs in
the same way). Every job checkpoints its offsets; ``foreachBatch`` sinks are
made idempotent per batch id, so a restart resumes where the last committed
batch ended.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from reelpulse.operators.keyed import latest_per_key
from reelpulse.plans import ingest, logs, marts
from reelpulse.sources.store import FileSystem
from reelpulse.streaming.deltas import BatchTable, Manifest

# Longest micro-batch interval of the event load.
LOAD_TRIGGER = "20 seconds"
# Refresh period of the conversion table.
CONVERSION_TRIGGER = "10 seconds"


@dataclass
class StreamPaths:
    """Folders of one streaming job: its checkpoint and its outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def out(self, name: str) -> str:
        return f"{self.root}/{name}"


def file_stream(spark: SparkSession, path: str, schema: T.StructType | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path``: a folder of any name, or one file (its folder filtered to that name)."""
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if FileSystem(spark).is_file(path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# ------------------------------------------------------------------ event ingestion

class KeyedEventTable:
    """The event table by day of ``client_time``: one row per (request_id, event_type), the highest msg_offset wins.

    Batches add fresh rows. Every ``compact_after`` of them, ``compact`` merges
    those into the settled rows. Each fresh row is newer than all rows of its
    key before it, so a read settles keys among the fresh rows and passes the
    settled ones of other keys on as they are.
    """

    KEY = ("request_id", "event_type")
    DAY = "event_date"

    def __init__(self, spark: SparkSession, root: str, compact_after: int = 1000):
        self.events = BatchTable(spark, f"{root}/events", self.DAY)
        self.quarantine = BatchTable(spark, f"{root}/quarantine", "topic")
        self.compact_after = compact_after

    def upsert_batch(self, messages: DataFrame, batch_id: int) -> None:
        accepted, rejected = ingest.split_records(messages)
        decoded = ingest.dedup_events(ingest.decode_accepted(accepted))
        self.quarantine.write(rejected, batch_id)
        if batch_id > self.events.manifest().last_batch:
            self._add(decoded.withColumns({"ingestion_time": F.current_timestamp(),
                                           self.DAY: F.date_format("client_time", "yyyy-MM-dd")}), batch_id)
        if len(self.events.manifest().fresh) >= self.compact_after:
            self.compact()

    def _add(self, rows: DataFrame, batch_id: int) -> None:
        commit = self.events.store(rows)
        written = self.events.read_commit(commit, rows.schema)
        least, most = written.agg(F.min("msg_offset"), F.max("msg_offset")).first()
        newest = self.events.manifest().notes.get("newest_offset")
        if None not in (least, newest) and least <= newest:
            # Records older than stored ones are rare: sent again from an earlier offset. Only they are looked up.
            stored = self.read().select(*self.KEY, F.col("msg_offset").alias("stored_offset"))
            late = written.filter(F.col("msg_offset") <= newest).join(stored, list(self.KEY))
            outdated = late.filter(F.col("stored_offset") >= F.col("msg_offset")).select(*self.KEY)
            commit = self.events.store(written.join(outdated, list(self.KEY), "left_anti").select(*rows.columns))
        notes = {} if most is None else {"newest_offset": max(most, most if newest is None else newest)}
        self.events.add(commit, rows.schema, batch_id, **notes)

    def _fresh(self, manifest: Manifest) -> DataFrame:
        return latest_per_key(self.events.read_fresh(manifest), self.KEY, ["msg_offset"])

    def compact(self) -> None:
        """Merge fresh rows into the days that hold them or an older row of their keys; other days stay as they are."""
        manifest = self.events.manifest()
        if not manifest.fresh:
            return
        fresh = self._fresh(manifest)
        outdated = (self.events.read_settled(manifest).select(*self.KEY, self.DAY)
                    .join(fresh.select(*self.KEY), list(self.KEY), "left_semi").select(self.DAY).distinct())
        days = {p for parts in manifest.fresh.values() for p in parts} | {f"{self.DAY}={r[0]}" for r in outdated.collect()}
        self.events.settle(ingest.merge_events(self.events.read_settled(manifest, days), fresh), days)

    def read(self, since: str | None = None, until: str | None = None) -> DataFrame | None:
        """Current rows, or those of the days ``since`` to ``until`` (both included, as yyyy-MM-dd); None before any batch.

        Of the settled rows, only the folders of those days are opened.
        """
        manifest = self.events.manifest()
        if not manifest.number:
            return None
        first, last = f"{self.DAY}={since or ''}", f"{self.DAY}={until or '~'}"
        fresh, day = self._fresh(manifest), F.col(self.DAY)
        settled = self.events.read_settled(manifest, {p for p in manifest.settled if first <= p <= last})
        rows = ingest.merge_events(settled, fresh)
        return rows.filter(day.between(since or "", until or "~"))


def ingest_event_stream(spark: SparkSession, messages_path: str, root: str, available_now: bool = True):
    """Start the continuous load of raw topic records into the keyed event table."""
    paths = StreamPaths(root)
    table = KeyedEventTable(spark, paths.out("user_events"))
    stream = file_stream(spark, messages_path)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: table.upsert_batch(df, bid))
              .option("checkpointLocation", paths.checkpoint))
    return _trigger(writer, available_now, LOAD_TRIGGER).start(), table


# ------------------------------------------------------------------ hourly film mart

class HourlyMartStore:
    """Per-(hour, film, user) view counts by date, and the mart by date.

    A batch rewrites only the mart dates its events touch, recomputed from the
    counts of those dates, so late events update their old hour exactly. Every
    ``compact_after`` batches, the counts of each user are added up.
    """

    COUNTED = ("bucket_date", "bucket_hour", "film_id", "user_id")

    def __init__(self, spark: SparkSession, root: str, compact_after: int = 100):
        self.spark = spark
        self.counts = BatchTable(spark, f"{root}/per_user", "bucket_date")
        self.mart_path = f"{root}/film_watch_hourly"
        self.compact_after = compact_after

    def apply_batch(self, events: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "client_time")
        per_user = (marts.views(events).withColumns({"bucket_hour": hour, "bucket_date": F.to_date(hour)})
                    .groupBy(*self.COUNTED).agg(F.count(F.lit(1)).alias("n")))
        self.counts.write(per_user, batch_id)
        manifest = self.counts.manifest()
        totals = self._totals(manifest.last_parts)
        mart = marts.counts_and_viewers(totals, ["bucket_date", "bucket_hour", "film_id"], "views", "unique_viewers")
        (mart.repartition("bucket_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket_date").parquet(self.mart_path))
        if len(manifest.fresh) >= self.compact_after:
            touched = {p for parts in manifest.fresh.values() for p in parts}
            self.counts.settle(self._totals(touched), touched)

    def _totals(self, dates: Collection[str]) -> DataFrame:
        return self.counts.read(dates).groupBy(*self.COUNTED).agg(F.sum("n").alias("n"))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.mart_path).select("bucket_hour", "film_id", "views", "unique_viewers")


def stream_film_watch_hourly(spark: SparkSession, events_path: str, root: str, available_now: bool = True):
    paths = StreamPaths(root)
    store = HourlyMartStore(spark, paths.out("hourly"))
    writer = (file_stream(spark, events_path).writeStream
              .foreachBatch(lambda df, bid: store.apply_batch(df, bid))
              .option("checkpointLocation", paths.checkpoint))
    return _trigger(writer, available_now, LOAD_TRIGGER).start(), store


# ------------------------------------------------------------------ rule conversion

def distinct_parties(pairs: DataFrame) -> DataFrame:
    """Each distinct (rule_code, user_id) once per kind, and once more as ``either``. On a stream: when first seen."""
    return (pairs.select("rule_code", "user_id", F.explode(F.array("kind", F.lit("either"))).alias("kind"))
            .dropDuplicates(["rule_code", "user_id", "kind"]))


class ConversionStore:
    """Per rule, the distinct users sent, those who clicked, and those of either kind.

    Users who were sent a rule and clicked it are sent + clicked - either, so
    all three only ever grow by the newly seen users of a batch. A batch reads
    its own rows and one row per rule.
    """

    KINDS = ("sent", "clicked", "either")

    def __init__(self, spark: SparkSession, root: str):
        self.rules = BatchTable(spark, f"{root}/rule_counts")

    def apply_batch(self, first_seen: DataFrame, batch_id: int) -> None:
        """Add the rows of ``distinct_parties`` that no earlier batch held."""
        if batch_id <= self.rules.manifest().last_batch:
            return
        counts = first_seen.groupBy("rule_code").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in self.KINDS])
        before = self.rules.read()
        if before is not None:
            counts = before.unionByName(counts).groupBy("rule_code").agg(*[F.sum(k).alias(k) for k in self.KINDS])
        self.rules.settle(counts, [""], batch_id)

    def read(self) -> DataFrame:
        return self.rules.read().filter("sent > 0").select(
            "rule_code", F.col("sent").alias("sent_users"),
            (F.col("sent") + F.col("clicked") - F.col("either")).alias("clicked_users"))


def stream_rule_conversion(spark: SparkSession, dispatch_path: str, events_path: str, root: str,
                           available_now: bool = True):
    """Keep conversion counts current. The users seen per rule are the stream's state."""
    paths = StreamPaths(root)
    store = ConversionStore(spark, paths.out("conversion"))
    sends = file_stream(spark, dispatch_path).select("rule_code", "user_id", F.lit("sent").alias("kind"))
    clicks = (marts.clicked_recommendations(file_stream(spark, events_path)).dropna(subset=["rule_code", "user_id"])
              .select("rule_code", "user_id", F.lit("clicked").alias("kind")))
    writer = (distinct_parties(sends.unionByName(clicks)).writeStream
              .foreachBatch(lambda df, bid: store.apply_batch(df, bid))
              .option("checkpointLocation", paths.checkpoint))
    return _trigger(writer, available_now, CONVERSION_TRIGGER).start(), store


# ------------------------------------------------------------------ container logs

def ship_container_logs(spark: SparkSession, logs_path: str, root: str, available_now: bool = True):
    """Stream log lines into one folder per event day through the exactly-once file sink."""
    paths = StreamPaths(root)
    out = paths.out("daily_logs")
    writer = (logs.shipped_logs(file_stream(spark, logs_path)).writeStream.format("parquet")
              .option("path", out).option("checkpointLocation", paths.checkpoint).partitionBy("log_date")
              .outputMode("append"))
    return _trigger(writer, available_now, LOAD_TRIGGER).start(), out


# Keys are followed in so many groups: a call and a row of state for each key would cost far more than its lines.
RATE_GROUPS = 1024
# The open windows of a group's keys, as columns.
RATE_STATE_SCHEMA = T.StructType([
    T.StructField("path", T.ArrayType(T.StringType())), T.StructField("remote_addr", T.ArrayType(T.StringType())),
    T.StructField("opened_us", T.ArrayType(T.LongType())), T.StructField("count", T.ArrayType(T.LongType()))])


def _rate_state_fn(limit: int, period_seconds: int):
    period_us = int(period_seconds * 1_000_000)

    def fn(key, batches, state):
        windows = {(path, addr): (opened, count) for path, addr, opened, count in zip(*state.get, strict=True)} if state.exists else {}
        flagged = None
        if not state.hasTimedOut:
            pdf = pd.concat(list(batches), ignore_index=True).sort_values(["event_time", "log_offset"], kind="stable")
            t_us = pdf["event_time"].astype("datetime64[us]").astype("int64").tolist()
            paths, addrs = (pdf[k].astype(object).where(pdf[k].notna(), None) for k in ("path", "remote_addr"))
            flags = []
            for path, addr, t in zip(paths, addrs, t_us, strict=True):
                opened, count = windows.get((path, addr), (t, 0))
                if t >= opened + period_us:
                    opened, count = t, 0
                windows[path, addr] = opened, count + 1
                flags.append(count + 1 > limit)
            flagged = pdf.assign(flagged=flags)[["log_offset", "path", "remote_addr", "event_time", "flagged"]]
        # A pause in arrival says nothing about a window: it closes when event time has passed its end.
        passed = state.getCurrentWatermarkMs() * 1000
        still = [(*k, opened, count) for k, (opened, count) in windows.items() if opened + period_us > passed]
        if still:
            state.update(tuple(map(list, zip(*still, strict=True))))
            state.setTimeoutDuration(period_seconds * 1000)
        elif state.exists:
            state.remove()
        if flagged is not None:
            yield flagged

    return fn


def stream_flag_rate_limited(spark: SparkSession, logs_path: str, root: str, limit: int = 20,
                             period_seconds: int = 60, available_now: bool = True, lateness: str = "1 hour"):
    """Flag over-limit proxy requests as lines stream in, holding (window opened, hits) per key.

    A key's window is kept until the newest line of all keys is ``lateness``
    past its end, however long the stream pauses. No line is dropped as late:
    the watermark only tells when state can go. Lines of a key are expected in
    event-time order.
    """
    paths = StreamPaths(root)
    out = paths.out("rate_flags")
    access = logs.parse_access_logs(file_stream(spark, logs_path))
    hits = access.select("log_offset", logs.request_path(F.col("request_uri")).alias("path"), "remote_addr",
                         "event_time").filter(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
    keys = F.pmod(F.xxhash64("path", "remote_addr"), F.lit(RATE_GROUPS))
    flagged = hits.withColumn("key_group", keys).groupBy("key_group").applyInPandasWithState(
        _rate_state_fn(limit, period_seconds), logs.RATE_FLAG_SCHEMA, RATE_STATE_SCHEMA, "append",
        GroupStateTimeout.ProcessingTimeTimeout)
    writer = (flagged.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", paths.checkpoint).outputMode("append"))
    # State timeouts are checked on batches that carry data; empty batches only for
    # timeouts would keep an availableNow run from finishing. The stream copies the
    # session's settings when it starts, so the change applies to this query alone.
    conf_key = "spark.sql.streaming.noDataMicroBatches.enabled"
    previous = spark.conf.get(conf_key, "true")
    spark.conf.set(conf_key, "false")
    try:
        query = _trigger(writer, available_now, LOAD_TRIGGER).start()
    finally:
        spark.conf.set(conf_key, previous)
    return query, out
