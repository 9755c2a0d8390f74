"""Jobs over the viewing data: dimensions, marts, dashboards and audiences.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions import times
from reelpulse.plans import audience_habits, audiences, dashboards, dimensions, marts, sketches
from reelpulse.sources.store import replace_stored
from reelpulse.sources.tables import Tables

AS_OF = times.DEFAULT_AS_OF


def dim_genres(spark: SparkSession, folder: str) -> DataFrame:
    return replace_stored(dimensions.dim_genres(Tables(spark, folder).genre), "dim_genres")


def dim_films(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return replace_stored(dimensions.dim_films(t.film_work, t.genre_film_work, t.genre, as_of), "dim_films")


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    return replace_stored(dimensions.dim_users(Tables(spark, folder).app_users), "dim_users")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    settings = Tables(spark, folder).staff_settings
    holidays = settings.filter((F.col("kind") == "holiday") & F.col("day").isNotNull()).select(F.col("day").alias("date"))
    return replace_stored(dimensions.dim_date(spark, holidays=holidays), "dim_date")


def sync_snapshots(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Replace the stored dimensions and send log whole, and report the rows stored of each."""
    snapshots = {
        "dim_genres": dim_genres(spark, folder),
        "dim_films": dim_films(spark, folder, as_of),
        "dim_users": dim_users(spark, folder),
        "dim_date": dim_date(spark, folder),
        "dispatch_log": replace_stored(Tables(spark, folder).dispatch_log, "dispatch_log"),
    }
    return spark.createDataFrame([(name, stored.count()) for name, stored in snapshots.items()], "snapshot string, rows bigint")


def viewer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return audience_habits.viewer_retention(Tables(spark, folder).user_events)


def also_watched_films(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    return audience_habits.also_watched_films(t.user_events, t.film_work, k)


def viewing_after_send(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    t = Tables(spark, folder)
    return audience_habits.viewing_after_send(t.dispatch_log, t.user_events, as_of, days)


def user_activity(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return replace_stored(marts.user_activity(Tables(spark, folder).user_events, as_of), "user_activity")


def user_top_genres(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return replace_stored(marts.user_top_genres(t.user_events, t.genre_film_work, t.genre, as_of), "user_top_genres")


def segment_film_activity(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return replace_stored(marts.segment_film_activity(t.user_events, t.app_users, as_of), "segment_film_activity")


def film_watch_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return replace_stored(marts.film_watch_hourly(Tables(spark, folder).user_events), "film_watch_hourly")


def weekend_film_activity(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return replace_stored(marts.weekend_film_activity(t.user_events, dimensions.dim_date(spark), as_of), "weekend_film_activity")


def rule_conversion(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return replace_stored(marts.rule_conversion(t.dispatch_log, t.user_events), "rule_conversion")


def segment_conversion(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return marts.segment_conversion(t.dispatch_log, t.user_events, t.app_users)


def conversion_funnel(spark: SparkSession, folder: str, rule_code: str = "winback_7d") -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.conversion_funnel(marts.rule_conversion(t.dispatch_log.filter(F.col("rule_code") == rule_code), t.user_events), rule_code)


def click_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.click_rate(marts.rule_conversion(t.dispatch_log, t.user_events))


def hourly_views(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    # Hours that began before the period are left out whole, so older events need not be read.
    recent = Tables(spark, folder).user_events.filter(F.col("client_time") >= times.minus(as_of, days=30))
    return dashboards.hourly_views(marts.film_watch_hourly(recent), as_of)


def top_segments(spark: SparkSession, folder: str, as_of="2026-11-30 18:00:00", n: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.top_segments(marts.segment_film_activity(t.user_events, t.app_users, as_of), as_of, n)


def weekend_vs_weekday(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return dashboards.weekend_vs_weekday(Tables(spark, folder).user_events, dimensions.dim_date(spark), as_of)


def distinct_clickers(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.distinct_clickers(Tables(spark, folder).user_events)


def approx_hourly_unique_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_hourly_unique_viewers(Tables(spark, folder).user_events)


def approx_segment_viewers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sketches.approx_segment_viewers(t.user_events, t.app_users)


def winback_audience(spark: SparkSession, folder: str, as_of=AS_OF, idle_days: int = 7) -> DataFrame:
    t = Tables(spark, folder)
    return audiences.winback_audience(marts.user_activity(t.user_events, as_of),
                                      marts.user_top_genres(t.user_events, t.genre_film_work, t.genre, as_of),
                                      as_of, idle_days)


def segment_trend_audience(spark: SparkSession, folder: str, as_of=AS_OF, min_viewers: int = 100) -> DataFrame:
    t = Tables(spark, folder)
    return audiences.segment_trend_audience(marts.segment_film_activity(t.user_events, t.app_users, as_of),
                                            t.app_users, t.user_events, as_of, min_viewers)


def weekend_burst_audience(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    weekend = marts.weekend_film_activity(t.user_events, dimensions.dim_date(spark), as_of)
    return audiences.weekend_burst_audience(weekend, t.user_events, as_of)


def dropoff_audience(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return audiences.dropoff_audience(t.user_events, t.film_work, t.genre_film_work, t.genre, as_of)


def approx_daily_unique_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_daily_unique_viewers(Tables(spark, folder).user_events)
