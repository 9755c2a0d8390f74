"""Viewing and conversion marts over the keyed event table.

Every distinct count is computed in two aggregation steps: first one row per
(group, user) with its view count, then the group totals. Both steps combine
map-side, so a hot user or a hot film never ships all of its raw rows through
one shuffle partition, and the counts stay exact.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import times
from reelpulse.operators.keyed import top_k_per_group
from reelpulse.plans import dimensions

VIEW = "view"


def views(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_type") == VIEW)


def recent_views(events: DataFrame, as_of, **window) -> DataFrame:
    """View events with client_time strictly after ``as_of - window``; no upper bound."""
    return views(events).filter(F.col("client_time") > times.minus(as_of, **window))


def per_user_counts(df: DataFrame, group: list[str], n: str = "n") -> DataFrame:
    """Rows per (group, user_id): the first, map-side combinable, step of a distinct count."""
    return df.groupBy(*group, "user_id").agg(F.count(F.lit(1)).alias(n))


def counts_and_viewers(per_user: DataFrame, group: list[str], views_col: str, viewers_col: str,
                       n: str = "n") -> DataFrame:
    return per_user.groupBy(*group).agg(F.sum(n).cast("bigint").alias(views_col),
                                        F.count(F.lit(1)).alias(viewers_col))


def user_activity(events: DataFrame, as_of=times.DEFAULT_AS_OF, days: int = 30,
                  active_min: int = 12) -> DataFrame:
    return (recent_views(events, as_of, days=days)
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("watches_last_30d"), F.max("client_time").alias("last_watch_at"))
            .select("user_id", "watches_last_30d",
                    (F.col("watches_last_30d") >= active_min).alias("was_active_last_month"),
                    "last_watch_at"))


def user_genre_views(events: DataFrame, genre_film_work: DataFrame, genre: DataFrame,
                     as_of=times.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """(user_id, name, views): recent views counted once per genre of the film.

    Views are first reduced to one row per (user, film), so the join to the
    film's genres multiplies distinct pairs, not raw events.
    """
    per_film = (recent_views(events, as_of, days=days).filter(F.col("film_id").isNotNull())
                .groupBy("user_id", "film_id").agg(F.count(F.lit(1)).alias("n")))
    links = dimensions.film_genre_links(genre_film_work, genre)
    return (per_film.join(links, "film_id")
            .groupBy("user_id", "name").agg(F.sum("n").cast("bigint").alias("views")))


def user_top_genres(events: DataFrame, genre_film_work: DataFrame, genre: DataFrame,
                    as_of=times.DEFAULT_AS_OF, days: int = 30, k: int = 3) -> DataFrame:
    ranked = top_k_per_group(user_genre_views(events, genre_film_work, genre, as_of, days), ["user_id"],
                             [F.col("views").desc(), F.col("name").asc()], k, pos="rank")
    return (ranked.groupBy("user_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "name"))).alias("_r"))
            .select("user_id", F.transform("_r", lambda r: r["name"]).alias("top_genres")))


def segment_film_activity(events: DataFrame, app_users: DataFrame, as_of=times.DEFAULT_AS_OF,
                          hours: int = 24) -> DataFrame:
    """Views of the trailing ``hours`` by (UTC date, segment, film); unknown users drop out."""
    per_user = per_user_counts(
        recent_views(events, as_of, hours=hours).withColumn("bucket_date", F.to_date("client_time")),
        ["bucket_date", "film_id"])
    segments = dimensions.dim_users(app_users).select("user_id", F.col("segment_code").alias("segment"))
    return counts_and_viewers(per_user.join(segments, "user_id"), ["bucket_date", "segment", "film_id"],
                              "views_24h", "viewer_count_24h")


def film_watch_hourly(events: DataFrame) -> DataFrame:
    per_user = per_user_counts(views(events).withColumn("bucket_hour", F.date_trunc("hour", "client_time")),
                               ["bucket_hour", "film_id"])
    return counts_and_viewers(per_user, ["bucket_hour", "film_id"], "views", "unique_viewers")


def weekend_views(events: DataFrame, calendar: DataFrame, as_of=times.DEFAULT_AS_OF,
                  days: int = 60) -> DataFrame:
    """Recent views whose UTC client date is in ``calendar``, with its ``is_weekend`` flag.

    The calendar is broadcast: a generated calendar has one row per day, a
    bound known before the job runs.
    """
    cal = calendar.select(F.col("date").alias("bucket_date"), "is_weekend")
    return (recent_views(events, as_of, days=days).withColumn("bucket_date", F.to_date("client_time"))
            .join(F.broadcast(cal), "bucket_date"))


def weekend_film_activity(events: DataFrame, calendar: DataFrame, as_of=times.DEFAULT_AS_OF,
                          days: int = 60) -> DataFrame:
    per_user = per_user_counts(weekend_views(events, calendar, as_of, days).filter("is_weekend"),
                               ["bucket_date", "film_id"])
    return counts_and_viewers(per_user, ["bucket_date", "film_id"], "views", "unique_viewers")


def clicked_recommendations(events: DataFrame) -> DataFrame:
    return events.filter((F.col("event_type") == "recommendation") & (F.col("action") == "clicked"))


def rule_conversion(dispatch_log: DataFrame, events: DataFrame) -> DataFrame:
    """Per rule: distinct users sent, and distinct users among them who clicked that rule."""
    sent = dispatch_log.select("rule_code", "user_id").distinct()
    clicked = (clicked_recommendations(events).select("rule_code", "user_id").distinct()
               .withColumn("clicked", F.lit(1)))
    return (sent.join(clicked, ["rule_code", "user_id"], "left")
            .groupBy("rule_code")
            .agg(F.count(F.lit(1)).alias("sent_users"), F.count("clicked").alias("clicked_users")))


def segment_conversion(dispatch_log: DataFrame, events: DataFrame, app_users: DataFrame) -> DataFrame:
    """rule_conversion split by the recipient's segment; unknown recipients are X_X_X."""
    sent = dispatch_log.select("rule_code", "user_id").distinct()
    clicked = (clicked_recommendations(events).select("rule_code", "user_id").distinct()
               .withColumn("clicked", F.lit(1)))
    segments = dimensions.dim_users(app_users).select("user_id", F.col("segment_code").alias("segment"))
    return (sent.join(clicked, ["rule_code", "user_id"], "left").join(segments, "user_id", "left")
            .withColumn("segment", F.coalesce("segment", F.lit("X_X_X")))
            .groupBy("rule_code", "segment")
            .agg(F.count(F.lit(1)).alias("sent_users"), F.count("clicked").alias("clicked_users")))


MART_NAMES = ("user_activity", "user_top_genres", "segment_film_activity", "film_watch_hourly",
              "weekend_film_activity", "rule_conversion")


TRAILING_DAYS = 60


def trailing_views(events: DataFrame, as_of=times.DEFAULT_AS_OF, days: int = TRAILING_DAYS) -> DataFrame:
    """The view rows every trailing-window mart needs (the widest window), with only their columns."""
    return recent_views(events, as_of, days=days).select("user_id", "event_type", "client_time", "film_id")


def all_marts(events: DataFrame, app_users: DataFrame, genre_film_work: DataFrame, genre: DataFrame,
              dispatch_log: DataFrame, calendar: DataFrame, as_of=times.DEFAULT_AS_OF,
              recent: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six marts for one ``as_of`` with their default parameters.

    ``recent`` may hold ``trailing_views`` computed once (for example
    checkpointed); the four trailing-window marts then read it instead of
    scanning the event table each.
    """
    window = events if recent is None else recent
    return {
        "user_activity": user_activity(window, as_of),
        "user_top_genres": user_top_genres(window, genre_film_work, genre, as_of),
        "segment_film_activity": segment_film_activity(window, app_users, as_of),
        "film_watch_hourly": film_watch_hourly(events),
        "weekend_film_activity": weekend_film_activity(window, calendar, as_of),
        "rule_conversion": rule_conversion(dispatch_log, events),
    }


# Reference SQL (DuckDB) for the marts at the default as_of 2026-12-01 00:00:00 UTC.
USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS watches_last_30d, count(*) >= 12 AS was_active_last_month,
       max(client_time) AS last_watch_at
FROM user_events
WHERE event_type = 'view' AND client_time > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY user_id
"""

USER_TOP_GENRES_SQL = """
WITH v AS (
  SELECT e.user_id, g.name, count(*) AS n
  FROM user_events e JOIN genre_film_work l ON l.film_work_id = e.film_id JOIN genre g ON g.id = l.genre_id
  WHERE e.event_type = 'view' AND e.client_time > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 DAY
  GROUP BY e.user_id, g.name),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, name) AS rk FROM v)
SELECT user_id, list(name ORDER BY rk) AS top_genres FROM r WHERE rk <= 3 GROUP BY user_id
"""

SEGMENT_FILM_ACTIVITY_SQL = """
WITH u AS (""" + dimensions.DIM_USERS_SQL + """)
SELECT CAST(timezone('UTC', e.client_time) AS DATE) AS bucket_date, u.segment_code AS segment, e.film_id,
       count(*) AS views_24h, count(DISTINCT e.user_id) AS viewer_count_24h
FROM user_events e JOIN u ON u.user_id = e.user_id
WHERE e.event_type = 'view' AND e.client_time > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY ALL
"""

FILM_WATCH_HOURLY_SQL = """
SELECT date_trunc('hour', timezone('UTC', client_time)) AS bucket_hour, film_id, count(*) AS views,
       count(DISTINCT user_id) AS unique_viewers
FROM user_events WHERE event_type = 'view' GROUP BY ALL
"""

WEEKEND_FILM_ACTIVITY_SQL = """
SELECT CAST(timezone('UTC', client_time) AS DATE) AS bucket_date, film_id, count(*) AS views,
       count(DISTINCT user_id) AS unique_viewers
FROM user_events
WHERE event_type = 'view' AND client_time > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 60 DAY
  AND isodow(CAST(timezone('UTC', client_time) AS DATE)) IN (6, 7)
  AND CAST(timezone('UTC', client_time) AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
GROUP BY ALL
"""

RULE_CONVERSION_SQL = """
WITH s AS (SELECT DISTINCT rule_code, user_id FROM dispatch_log),
c AS (SELECT DISTINCT rule_code, user_id FROM user_events WHERE event_type = 'recommendation' AND action = 'clicked')
SELECT s.rule_code, count(*) AS sent_users, count(c.user_id) AS clicked_users
FROM s LEFT JOIN c ON c.rule_code = s.rule_code AND c.user_id = s.user_id GROUP BY s.rule_code
"""

SEGMENT_CONVERSION_SQL = """
WITH s AS (SELECT DISTINCT rule_code, user_id FROM dispatch_log),
c AS (SELECT DISTINCT rule_code, user_id FROM user_events WHERE event_type = 'recommendation' AND action = 'clicked'),
u AS (""" + dimensions.DIM_USERS_SQL + """)
SELECT s.rule_code, COALESCE(u.segment_code, 'X_X_X') AS segment, count(*) AS sent_users,
       count(c.user_id) AS clicked_users
FROM s LEFT JOIN c ON c.rule_code = s.rule_code AND c.user_id = s.user_id LEFT JOIN u ON u.user_id = s.user_id
GROUP BY ALL
"""
