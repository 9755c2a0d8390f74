"""Approximate distinct viewers with mergeable HyperLogLog sketches.

Sketches are binary columns: a day, a week or several parts of a table roll up
by ``hll_union_agg`` without going back to the raw events, so a long history
never needs one exact distinct over all of it. Small groups stay exact because
the sketch keeps a list of hashes until it fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.plans import dimensions, marts

# log2 of the sketch's bucket count: about 0.8% relative standard error.
LG_CONFIG_K = 14


def hourly_viewer_sketches(events: DataFrame, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """(bucket_hour, film_id, views, viewers_sketch) over all view events."""
    return (marts.views(events).withColumn("bucket_hour", F.date_trunc("hour", "client_time"))
            .groupBy("bucket_hour", "film_id")
            .agg(F.count(F.lit(1)).alias("views"), F.hll_sketch_agg("user_id", lg_k).alias("viewers_sketch")))


def estimate(sketches: DataFrame, sketch: str = "viewers_sketch", out: str = "approx_viewers") -> DataFrame:
    return sketches.withColumn(out, F.hll_sketch_estimate(sketch)).drop(sketch)


def daily_from_hourly(sketches: DataFrame) -> DataFrame:
    """Roll hourly film sketches up to (bucket_date, film_id) by merging them."""
    return (sketches.groupBy(F.to_date("bucket_hour").alias("bucket_date"), "film_id")
            .agg(F.sum("views").cast("bigint").alias("views"),
                 F.hll_union_agg("viewers_sketch", True).alias("viewers_sketch")))


def approx_hourly_unique_viewers(events: DataFrame) -> DataFrame:
    return estimate(hourly_viewer_sketches(events)).select("bucket_hour", "film_id", "views", "approx_viewers")


def segment_viewer_sketches(events: DataFrame, app_users: DataFrame, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """(bucket_date, segment, views, viewers_sketch) for views of known users, all history."""
    per_user = marts.per_user_counts(marts.views(events).withColumn("bucket_date", F.to_date("client_time")),
                                     ["bucket_date"])
    segments = dimensions.dim_users(app_users).select("user_id", F.col("segment_code").alias("segment"))
    return (per_user.join(segments, "user_id")
            .groupBy("bucket_date", "segment")
            .agg(F.sum("n").cast("bigint").alias("views"), F.hll_sketch_agg("user_id", lg_k).alias("viewers_sketch")))


def approx_segment_viewers(events: DataFrame, app_users: DataFrame) -> DataFrame:
    return estimate(segment_viewer_sketches(events, app_users)).select("bucket_date", "segment", "views",
                                                                       "approx_viewers")


def approx_daily_unique_viewers(events: DataFrame) -> DataFrame:
    """Per film and UTC day, exact views and approximate viewers, merged from the hourly sketches."""
    return estimate(daily_from_hourly(hourly_viewer_sketches(events))).select("bucket_date", "film_id", "views",
                                                                              "approx_viewers")
