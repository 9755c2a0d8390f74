"""Dashboard queries read from the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions import times
from reelpulse.plans import dimensions, marts


def conversion_funnel(conversion: DataFrame, rule_code: str = "winback_7d") -> DataFrame:
    """Two rows (stage, users) for one rule: sent and clicked; none for an unknown rule."""
    return (conversion.filter(F.col("rule_code") == rule_code)
            .select(F.explode(F.array(
                F.struct(F.lit("sent").alias("stage"), F.col("sent_users").alias("users")),
                F.struct(F.lit("clicked").alias("stage"), F.col("clicked_users").alias("users")))).alias("s"))
            .select("s.stage", "s.users"))


def click_rate(conversion: DataFrame) -> DataFrame:
    """Click rate in percent, rounded half up to one decimal with exact integer arithmetic."""
    tenths = F.expr("(2000 * clicked_users + sent_users) div (2 * sent_users)")
    pct = F.when(F.col("sent_users") > 0, (tenths.cast("decimal(20,0)") / 10).cast("decimal(5,1)"))
    return conversion.select("rule_code", "sent_users", "clicked_users", pct.alias("click_rate_pct"))


def hourly_views(hourly: DataFrame, as_of=times.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Views and summed per-film uniques per hour since ``as_of - days``, in time order.

    A person watching two films in one hour counts twice, as on the dashboard.
    """
    return (hourly.filter(F.col("bucket_hour") >= times.minus(as_of, days=days))
            .groupBy("bucket_hour")
            .agg(F.sum("views").cast("bigint").alias("views"),
                 F.sum("unique_viewers").cast("bigint").alias("viewers"))
            .orderBy("bucket_hour"))


def top_segments(segment_activity: DataFrame, as_of="2026-11-30 18:00:00", n: int = 10) -> DataFrame:
    """Today's ``n`` segments by summed per-film viewers; ties by segment name."""
    totals = (segment_activity.filter(F.col("bucket_date") == times.day(as_of))
              .groupBy("segment")
              .agg(F.sum("viewer_count_24h").cast("bigint").alias("viewers"),
                   F.sum("views_24h").cast("bigint").alias("views")))
    top = totals.orderBy(F.col("viewers").desc(), F.col("segment").asc()).limit(n)
    # at most n rows reach this window
    rank = F.row_number().over(Window.orderBy(F.col("viewers").desc(), F.col("segment").asc()))
    return top.select(rank.cast("int").alias("rank"), "segment", "viewers", "views")


def weekend_vs_weekday(events: DataFrame, calendar: DataFrame, as_of=times.DEFAULT_AS_OF,
                       days: int = 60) -> DataFrame:
    return (marts.weekend_views(events, calendar, as_of, days)
            .groupBy(F.when(F.col("is_weekend"), "weekend").otherwise("weekday").alias("day_type"))
            .agg(F.count(F.lit(1)).alias("views")))


def distinct_clickers(events: DataFrame) -> DataFrame:
    return marts.clicked_recommendations(events).agg(F.count_distinct("user_id").alias("clickers"))


# Reference SQL (DuckDB) for the dashboard queries at their default parameters.
CONVERSION_FUNNEL_SQL = """
WITH m AS (""" + marts.RULE_CONVERSION_SQL + """)
SELECT 'sent' AS stage, sent_users AS users FROM m WHERE rule_code = 'winback_7d'
UNION ALL SELECT 'clicked', clicked_users FROM m WHERE rule_code = 'winback_7d'
"""

CLICK_RATE_SQL = """
WITH m AS (""" + marts.RULE_CONVERSION_SQL + """)
SELECT rule_code, sent_users, clicked_users,
       CASE WHEN sent_users > 0 THEN CAST(round(CAST(clicked_users AS DECIMAL(38, 10)) * 100 / sent_users, 1)
            AS DECIMAL(5, 1)) END AS click_rate_pct
FROM m
"""

HOURLY_VIEWS_SQL = """
WITH h AS (""" + marts.FILM_WATCH_HOURLY_SQL + """)
SELECT bucket_hour, CAST(sum(views) AS BIGINT) AS views, CAST(sum(unique_viewers) AS BIGINT) AS viewers
FROM h WHERE bucket_hour >= TIMESTAMP '2026-11-01 00:00:00' GROUP BY bucket_hour ORDER BY bucket_hour
"""

TOP_SEGMENTS_SQL = """
WITH u AS (""" + dimensions.DIM_USERS_SQL + """),
a AS (
  SELECT CAST(timezone('UTC', e.client_time) AS DATE) AS bucket_date, u.segment_code AS segment, e.film_id,
         count(*) AS views_24h, count(DISTINCT e.user_id) AS viewer_count_24h
  FROM user_events e JOIN u ON u.user_id = e.user_id
  WHERE e.event_type = 'view' AND e.client_time > TIMESTAMPTZ '2026-11-30 18:00:00+00' - INTERVAL 24 HOUR
  GROUP BY ALL),
t AS (SELECT segment, CAST(sum(viewer_count_24h) AS BIGINT) AS viewers, CAST(sum(views_24h) AS BIGINT) AS views
      FROM a WHERE bucket_date = DATE '2026-11-30' GROUP BY segment)
SELECT CAST(row_number() OVER (ORDER BY viewers DESC, segment) AS INTEGER) AS rank, segment, viewers, views
FROM t QUALIFY rank <= 10
"""

WEEKEND_VS_WEEKDAY_SQL = """
SELECT CASE WHEN isodow(CAST(timezone('UTC', client_time) AS DATE)) IN (6, 7) THEN 'weekend' ELSE 'weekday' END
         AS day_type, count(*) AS views
FROM user_events
WHERE event_type = 'view' AND client_time > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 60 DAY
  AND CAST(timezone('UTC', client_time) AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
GROUP BY 1
"""

DISTINCT_CLICKERS_SQL = """
SELECT count(DISTINCT user_id) AS clickers FROM user_events
WHERE event_type = 'recommendation' AND action = 'clicked'
"""
