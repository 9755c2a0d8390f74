"""What viewers do over time: weekly cohorts, views that follow a recommendation, and films watched by the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions import times
from reelpulse.operators.joins import broadcast_if_small
from reelpulse.operators.keyed import global_positions, running_last, top_k_per_group
from reelpulse.plans.marts import views
from reelpulse.sources.store import materialize

# Films of one user that one task pairs with all of that user's films.
PAIRED_FILMS = 500

def viewer_retention(events: DataFrame) -> DataFrame:
    """Per week of first viewing and weeks since, how many of those viewers watched again.

    Views are reduced to one row per user and week before anything else, so a
    busy account weighs no more than its number of weeks.
    """
    weeks = views(events).select("user_id", F.to_date(F.date_trunc("week", "client_time")).alias("week")).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = cohorts.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("viewers"))
    # Everyone of a cohort watched in its first week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("viewers"))).over(Window.partitionBy("cohort_week"))
    return (counts.withColumn("cohort_users", size)
            .withColumn("share", F.col("viewers") / F.col("cohort_users")))


def viewing_after_send(history: DataFrame, events: DataFrame, as_of=times.DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Per rule, sends whose whole period has passed, those followed by a view within it, and the mean hours to it.

    Sends and views of a user lie on one timeline read backwards, where the
    last view met is the next one in time; a busy user spans several partitions.
    """
    sends = (history.filter(F.col("sent_at") <= times.minus(as_of, days=days))
             .select("rule_code", "user_id", F.unix_micros("sent_at").alias("at")).distinct())
    seen = views(events).select(F.lit(None).cast("string").alias("rule_code"), "user_id", F.unix_micros("client_time").alias("at")).distinct()
    # At the same instant a send comes before the view backwards, so that view doesn't follow it.
    timeline = (sends.withColumn("is_view", F.lit(0)).unionByName(seen.withColumn("is_view", F.lit(1)))
                .withColumn("before", -F.col("at")))
    met = running_last(timeline, ["user_id"], ["before", "is_view", "rule_code"], {"next_view": F.when(F.col("is_view") == 1, F.col("at"))})
    wait = F.col("next_view") - F.col("at")
    followed = F.when(wait <= days * 86_400_000_000, wait / 3_600_000_000)
    return (met.filter(F.col("is_view") == 0).groupBy("rule_code")
            .agg(F.count(F.lit(1)).alias("sends"), F.count(followed).alias("followed_sends"), F.avg(followed).alias("mean_hours")))


def also_watched_films(events: DataFrame, films: DataFrame, k: int = 10) -> DataFrame:
    """For each film, the ``k`` others that most of its viewers also watched.

    Each user's films meet in pairs. Someone who has seen much of the catalog has
    very many pairs, so one side of them is dealt out in blocks of PAIRED_FILMS.
    Films are numbered by id, which keeps the pairs small and their order right.
    """
    numbers = materialize(global_positions(films.select(F.col("id").alias("film_id")).distinct(), [F.col("film_id")], "film").select("film_id", F.col("film").cast("int").alias("film")))
    seen = materialize(views(events).select("user_id", "film_id").distinct().join(broadcast_if_small(numbers), "film_id").select("user_id", "film"))
    blocks = seen.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / PAIRED_FILMS).cast("int").alias("blocks"))
    placed = seen.join(blocks, "user_id")
    one = placed.select("user_id", "film", (F.col("film") % F.col("blocks")).alias("block"))
    other = placed.select("user_id", F.col("film").alias("other"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = one.join(other, ["user_id", "block"]).filter("film < other").groupBy("film", "other").agg(F.count(F.lit(1)).alias("common_viewers"))
    both = pairs.unionByName(pairs.select(F.col("other").alias("film"), F.col("film").alias("other"), "common_viewers"))
    best = top_k_per_group(both, ["film"], [F.col("common_viewers").desc(), F.col("other").asc()], k, "place")
    named = broadcast_if_small(numbers.select(F.col("film").alias("other"), F.col("film_id").alias("other_film_id")))
    return (best.join(broadcast_if_small(numbers), "film").join(named, "other")
            .select("film_id", "other_film_id", "common_viewers", F.col("place").cast("int").alias("place")))


# Reference SQL (DuckDB) at the default parameters.
VIEWER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', client_time)) AS DATE) AS week
           FROM user_events WHERE event_type = 'view'),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS viewers, cohort_users,
       count(*) / cohort_users AS share
FROM w JOIN c USING (user_id) JOIN n USING (cohort_week) GROUP BY cohort_week, week, cohort_users
"""

VIEWING_AFTER_SEND_SQL = """
WITH s AS (SELECT DISTINCT rule_code, user_id, sent_at FROM dispatch_log WHERE sent_at <= TIMESTAMPTZ '2026-11-24 00:00:00+00'),
f AS (SELECT s.*, min(e.client_time) AS seen FROM s LEFT JOIN user_events e ON e.user_id = s.user_id AND e.event_type = 'view'
      AND e.client_time > s.sent_at AND e.client_time <= s.sent_at + INTERVAL 168 HOUR GROUP BY ALL)
SELECT rule_code, count(*) AS sends, count(seen) AS followed_sends, avg((epoch_us(seen) - epoch_us(sent_at)) / 3.6e9) AS mean_hours
FROM f GROUP BY rule_code
"""

ALSO_WATCHED_FILMS_SQL = """
WITH seen AS (SELECT DISTINCT user_id, film_id FROM user_events WHERE event_type = 'view' AND film_id IN (SELECT id FROM film_work)),
pairs AS (SELECT a.film_id, b.film_id AS other_film_id, count(*) AS common_viewers
          FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.film_id <> b.film_id GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY film_id ORDER BY common_viewers DESC, other_film_id) AS INTEGER) AS place
FROM pairs QUALIFY place <= 10
"""
