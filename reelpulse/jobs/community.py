"""Jobs over the community change log: ratings, bookmarks, reviews, votes, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.plans import community, marts
from reelpulse.plans.audiences import abandonment
from reelpulse.sources import store
from reelpulse.sources.tables import Tables


def apply_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Store the current ratings and, apart, the changes that were rejected."""
    changes = Tables(spark, folder).content_changes
    store.replace_stored(community.rejected_rating_changes(changes), "rejected_rating_changes")
    return store.replace_stored(community.apply_ratings(changes), "ratings")


def film_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return community.film_rating_stats(community.apply_ratings(t.content_changes), t.film_work)


def film_like_stats(spark: SparkSession, folder: str) -> DataFrame:
    return community.film_like_stats(community.apply_ratings(Tables(spark, folder).content_changes))


def user_ratings(spark: SparkSession, folder: str, lo: int = 0, hi: int = 10) -> DataFrame:
    return community.user_ratings(community.apply_ratings(Tables(spark, folder).content_changes), lo, hi)


def apply_bookmarks(spark: SparkSession, folder: str) -> DataFrame:
    return store.replace_stored(community.apply_bookmarks(Tables(spark, folder).content_changes), "bookmarks")


def user_bookmarks(spark: SparkSession, folder: str) -> DataFrame:
    return community.user_bookmarks(community.apply_bookmarks(Tables(spark, folder).content_changes))


def apply_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Store the live reviews and, apart, the changes that were rejected with their reasons."""
    changes = Tables(spark, folder).content_changes
    outcomes = store.materialize(community.review_outcomes(changes))
    rejected = outcomes.filter("NOT accepted").select("change_id", "changed_at", "op", "review_id", "user_id", "film_id", "reject_reason")
    store.replace_stored(rejected, "rejected_review_changes")
    return store.replace_stored(community.apply_reviews(changes, outcomes), "reviews")


def apply_review_votes(spark: SparkSession, folder: str) -> DataFrame:
    changes = Tables(spark, folder).content_changes
    votes = community.apply_review_votes(changes, store.materialize(community.review_outcomes(changes)))
    return store.replace_stored(votes, "review_votes")


def review_vote_totals(spark: SparkSession, folder: str) -> DataFrame:
    changes = Tables(spark, folder).content_changes
    outcomes = store.materialize(community.review_outcomes(changes))
    return community.review_vote_totals(community.apply_reviews(changes, outcomes),
                                        community.apply_review_votes(changes, outcomes))


def rank_reviews(spark: SparkSession, folder: str, sort: str = "created_at", desc: bool = True) -> DataFrame:
    changes = Tables(spark, folder).content_changes
    outcomes = store.materialize(community.review_outcomes(changes))
    reviews = community.apply_reviews(changes, outcomes)
    totals = community.review_vote_totals(reviews, community.apply_review_votes(changes, outcomes))
    return community.rank_reviews(totals, reviews, sort, desc)


def _zero(c: str):
    """A count column that is 0 where the left join found nothing."""
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _count_per(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("user_id")).agg(F.count(F.lit(1)).alias(name))


def user_profile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: views and last view, live ratings, bookmarks and reviews, messages and sends."""
    t = Tables(spark, folder)
    changes = t.content_changes
    views = (marts.views(t.user_events).groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("views"), F.max("client_time").alias("last_watch_at")))
    parts = [views,
             _count_per(community.apply_ratings(changes), "user_id", "ratings"),
             _count_per(community.apply_bookmarks(changes), "user_id", "bookmarks"),
             _count_per(community.apply_reviews(changes), "user_id", "reviews"),
             _count_per(t.outbox_messages, "user_id", "messages"),
             _count_per(t.dispatch_log, "user_id", "sends")]
    out = t.app_users.select(F.col("id").alias("user_id"))
    for p in parts:
        out = out.join(p, "user_id", "left")
    return out.select("user_id", _zero("views"), "last_watch_at", _zero("ratings"), _zero("bookmarks"),
                      _zero("reviews"), _zero("messages"), _zero("sends"))


def film_engagement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog film: views, viewers, early quits, rating count and mean, bookmarks, live reviews."""
    t = Tables(spark, folder)
    changes = t.content_changes
    per_viewer = (marts.views(t.user_events).filter(F.col("film_id").isNotNull())
                  .groupBy("film_id", "user_id").agg(F.count(F.lit(1)).alias("n")))
    viewing = per_viewer.groupBy("film_id").agg(F.sum("n").cast("bigint").alias("views"),
                                                F.count(F.lit(1)).alias("viewers"))
    quits = (abandonment(t.user_events).filter("abandoned").groupBy("film_id")
             .agg(F.count(F.lit(1)).alias("early_quits")))
    ratings = (community.apply_ratings(changes).groupBy("film_id")
               .agg(F.count(F.lit(1)).alias("ratings"), F.avg("score").alias("avg_score")))
    bookmarks = community.apply_bookmarks(changes).groupBy("film_id").agg(F.count(F.lit(1)).alias("bookmarks"))
    reviews = community.apply_reviews(changes).groupBy("film_id").agg(F.count(F.lit(1)).alias("reviews"))
    out = t.film_work.select(F.col("id").alias("film_id"))
    for p in (viewing, quits, ratings, bookmarks, reviews):
        out = out.join(p, "film_id", "left")
    return out.select("film_id", _zero("views"), _zero("viewers"), _zero("early_quits"), _zero("ratings"),
                      F.col("avg_score").cast("double").alias("avg_score"), _zero("bookmarks"), _zero("reviews"))
