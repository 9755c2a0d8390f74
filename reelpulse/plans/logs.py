"""Container log lines: JSON enrichment, proxy access-line parsing, daily layout, latency.

The access-line pattern is matched once per line (``rlike``) and split once
(``regexp_replace`` into a delimiter-joined record), instead of running the
regular expression once per field.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.functions import jsontext
from reelpulse.operators.keyed import join_null_safe, running_total, top_k_per_group
from reelpulse.operators.replay import group_starts
from reelpulse.sources.store import materialize

PROXY_CONTAINER = "movies-nginx"

# Proxy access-line fields, in line order.
ACCESS_FIELDS = ("remote_addr", "remote_user", "time_local", "request_method", "request_uri", "http_version",
                 "status", "body_bytes_sent", "http_referer", "http_user_agent", "http_x_forwarded_for",
                 "request_id", "limit_req_status")
# addr - user [dd/MMM/yyyy:HH:mm:ss zone] "METHOD uri HTTP/version" status bytes "referer" "agent"
# "forwarded" request_id limit_status, anchored at both ends.
ACCESS_LINE = (r'^(\S+) - (.*?) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
               r'"([A-Za-z]+) (.*?) HTTP/(\d+(?:\.\d+)?)" (\d+) (\d+) "(.*?)" "(.*?)" "(.*?)" (.*?) (.*)$')
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
_SEP = "\u0001"


def enrich_logs(lines: DataFrame) -> DataFrame:
    """Every line kept; ``log_data`` is the message when it is a JSON object; ``service`` the container."""
    return lines.select("log_offset", F.col("container_name").alias("service"),
                        F.when(jsontext.is_object_text(F.col("message")), F.col("message")).alias("log_data"),
                        "message")


def access_fields(message: Column) -> Column:
    """Array of the 13 access-line fields, or NULL when the line does not match the whole format."""
    joined = F.regexp_replace(message, ACCESS_LINE, _SEP.join(f"${i}" for i in range(1, 14)))
    return F.when(message.rlike(ACCESS_LINE), F.split(joined, _SEP))


def parse_access_logs(lines: DataFrame) -> DataFrame:
    """Proxy lines that match the access format, one row per log_offset, typed fields."""
    parsed = (lines.filter(F.col("container_name") == PROXY_CONTAINER)
              .select("log_offset", access_fields(F.col("message")).alias("_f"))
              .filter(F.col("_f").isNotNull())
              .dropDuplicates(["log_offset"]))
    cols = []
    for i, name in enumerate(ACCESS_FIELDS):
        c = F.col("_f")[i]
        if name == "time_local":
            cols.append(F.try_to_timestamp(c, F.lit(ACCESS_TIME_FORMAT)).alias("event_time"))
        elif name in ("status", "body_bytes_sent"):
            cols.append(c.try_cast("int").alias(name))
        else:
            cols.append(c.alias(name))
    return parsed.select("log_offset", *cols)


def request_path(uri: Column) -> Column:
    """The request URI up to any '?'."""
    return F.split(uri, r"\?", 2)[0]


def shipped_logs(lines: DataFrame) -> DataFrame:
    """Lines ready for daily storage: service, event time (the line's own for access lines), JSON, status."""
    f = access_fields(F.col("message"))
    is_access = (F.col("container_name") == PROXY_CONTAINER) & f.isNotNull()
    line_time = F.try_to_timestamp(f[2], F.lit(ACCESS_TIME_FORMAT))
    event_time = F.when(is_access & line_time.isNotNull(), line_time).otherwise(F.col("ingested_at"))
    return lines.select(
        "log_offset", F.col("container_name").alias("service"), event_time.alias("event_time"),
        F.to_date(event_time).alias("log_date"),
        F.when(jsontext.is_object_text(F.col("message")), F.col("message")).alias("log_data"),
        F.when(is_access, f[0]).alias("remote_addr"),
        F.when(is_access, f[6].try_cast("int")).alias("status"),
        "message")


def daily_log_report(shipped: DataFrame) -> DataFrame:
    return (shipped.groupBy("log_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("service").alias("services")))


def write_daily_logs(shipped: DataFrame, path: str, mode: str = "append") -> None:
    """One folder per ``log_date``, written by up to 16 tasks each, so that a busy day is shared and files stay few."""
    (shipped.repartition("log_date", F.col("log_offset") % 16).write.mode(mode).partitionBy("log_date").parquet(path))


def durations(lines: DataFrame) -> DataFrame:
    """(service, value): the numeric ``duration_ms`` of JSON log lines, repeats counted."""
    enriched = enrich_logs(lines)
    v = jsontext.parse(F.col("log_data"))
    kind = jsontext.field_kind(v, "duration_ms")
    value = F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT"),
                   F.try_variant_get(v, "$.duration_ms", "double"))
    return enriched.select("service", value.alias("value")).filter(F.col("value").isNotNull())


PERCENTILES = {"median": 0.5, "p95": 0.95, "p99": 0.99}


def latency_summary(values: DataFrame, by: str = "service", value: str = "value") -> DataFrame:
    """Exact mean, median, p95, p99 (linear interpolation between closest ranks), min and max.

    Equal values are counted first. Running counts over slices of the sorted values
    give each value its ranks, so no task holds all values of a busy service.
    """
    counts = materialize(values.filter(F.col(value).isNotNull()).groupBy(by, F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("times")))
    totals = counts.groupBy(by).agg(F.sum("times").alias("n"), (F.sum(F.col("v") * F.col("times")) / F.sum("times")).alias("mean"),
                                    F.min("v").alias("min"), F.max("v").alias("max"))
    ranked = join_null_safe(running_total(counts, [by], ["v"], F.col("times"), "upto"), totals, [by])

    def at(rank: Column) -> Column:
        """The value at a rank that starts from 0."""
        return F.max(F.when((F.col("upto") > rank) & (F.col("upto") - F.col("times") <= rank), F.col("v")))

    picked = {}
    for name, p in PERCENTILES.items():
        place = F.lit(p) * (F.col("n") - 1)
        picked |= {name: (at(F.floor(place)), at(F.ceil(place)), F.max(place - F.floor(place)))}
    found = ranked.groupBy(by, "n", "mean", "min", "max").agg(*[F.struct(low.alias("low"), high.alias("high"), part.alias("part")).alias(name) for name, (low, high, part) in picked.items()])
    between = [(F.col(f"{c}.low") * (1 - F.col(f"{c}.part")) + F.col(f"{c}.high") * F.col(f"{c}.part")).alias(c) for c in PERCENTILES]
    return found.select(by, "n", "mean", *between, "min", "max")


def approx_latency_summary(values: DataFrame, by: str = "service", value: str = "value",
                           accuracy: int = 1000) -> DataFrame:
    """Percentiles from a mergeable quantile summary; rank error about 1/accuracy of n."""
    v = F.col(value)
    q = F.percentile_approx(v, [0.5, 0.95, 0.99], accuracy)
    return (values.groupBy(by).agg(F.count(v).alias("n"), q.alias("_q"))
            .select(by, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


RATE_FLAG_SCHEMA = T.StructType([
    T.StructField("log_offset", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("remote_addr", T.StringType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("flagged", T.BooleanType())])


def _earlier_hits(pdf: pd.DataFrame, keys: list[str], period_us: int, state: dict) -> np.ndarray:
    """Hits of the open window before each row, for rows of hit counts sorted by (key, time).

    A window opens at a key's first time, or at a time at or after the open
    window's start plus the period. ``state`` carries it across calls.
    """
    t_us = pdf["event_time"].astype("datetime64[us]").astype("int64").tolist()
    starts, hits = group_starts(pdf, keys).tolist(), pdf["hits"].tolist()
    key_cols = [pdf[k].to_numpy() for k in keys]
    before = np.empty(len(t_us), dtype=np.int64)
    key, opened, count = state.get("key"), state.get("opened", 0), state.get("count", 0)
    for i, t in enumerate(t_us):
        if starts[i]:
            row_key = tuple(c[i] for c in key_cols)
            if row_key != key:
                key, opened, count = row_key, t, 0
        if t >= opened + period_us:
            opened, count = t, 0
        before[i] = count
        count += hits[i]
    state.update(key=key, opened=opened, count=count)
    return before


def flag_rate_limited(access: DataFrame, limit: int = 20, period_seconds: int = 60) -> DataFrame:
    """Flag hits beyond ``limit`` in a window that opens at a key's first hit and lasts ``period_seconds``.

    Windows depend only on the times at which a key has hits, and access lines
    carry whole seconds. So hits are counted per key and second before any
    shuffle, and one task follows a key through its seconds, however many hits
    they hold. Of each second, only the first ``limit`` hits can be within the
    limit; they are picked out, and all others are flagged.
    """
    keys = ["path", "remote_addr"]
    hits = materialize(access.dropDuplicates(["log_offset"])
                       .select("log_offset", request_path(F.col("request_uri")).alias("path"), "remote_addr", "event_time")
                       .filter(F.col("event_time").isNotNull()))
    seconds = hits.groupBy(*keys, "event_time").agg(F.count(F.lit(1)).alias("hits"))
    period_us = int(period_seconds * 1_000_000)

    def scan(batches):
        # rows arrive sorted by key and time; the open window carries over batch edges
        state: dict = {}
        for pdf in batches:
            if len(pdf):
                yield pdf.assign(before=_earlier_hits(pdf, keys, period_us, state)).drop(columns="hits")

    n = int(access.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = T.StructType([f for f in seconds.schema if f.name != "hits"]).add("before", "long")
    windows = (seconds.repartition(n, *keys).sortWithinPartitions(*keys, "event_time").mapInPandas(scan, schema)
               .filter(F.col("before") < limit))
    first_hits = top_k_per_group(hits, [*keys, "event_time"], [F.col("log_offset")], limit, "nth")
    within = (join_null_safe(first_hits, windows, [*keys, "event_time"])
              .filter(F.col("before") + F.col("nth") <= limit).select("log_offset", F.lit(False).alias("over")))
    return (hits.join(within, "log_offset", "left").withColumn("flagged", F.coalesce("over", F.lit(True)))
            .select(*[f.name for f in RATE_FLAG_SCHEMA]))
