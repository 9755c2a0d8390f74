"""Ratings, bookmarks, reviews and review votes from the community change log.

The change log holds single-row writes ``(change_id, changed_at, entity, op,
user_id, film_id, review_id, score, title, text)``. Applying it means
replaying each key's changes in (changed_at, change_id) order. Ratings and
bookmarks need only the changes after their key's last delete, found by one
join, and one aggregation over them. Reviews carry a uniqueness rule across
review ids of one author and film, so reviews that can affect each other are
replayed together in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.components import connected_components
from reelpulse.operators.joins import broadcast_if_small
from reelpulse.operators.keyed import number_within, running_last

ORDER = ("changed_at", "change_id")


def _order() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def changes_of(changes: DataFrame, entity: str) -> DataFrame:
    return changes.filter(F.col("entity") == entity)


# Tasks that share the changes of one busy key.
KEY_SHARES = 8


def _apply_set_delete(df: DataFrame, keys: list[str], set_op: str, value_cols: list[str]) -> DataFrame:
    """Replay set/delete changes per key. Keys with a set after their last delete are live;
    ``created_at`` is the first of those sets, ``updated_at`` and values come from the last one.

    Deletes are reduced to the last one of each key, and a copy of it goes to each share of the
    key's sets. The shares are combined before they meet, so no task reads a whole busy key.
    Exact duplicates of a change leave the result unchanged, so they need no extra pass.
    """
    share = F.pmod(F.xxhash64("change_id"), F.lit(KEY_SHARES))
    sets = df.filter(F.col("op") == set_op).select(*keys, *value_cols, *ORDER, share.alias("_share"))
    deletes = (df.filter(F.col("op") == "delete").groupBy(*keys).agg(F.max(_order()).alias("_deleted"))
               .select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_deleted",
                       F.explode(F.sequence(F.lit(0), F.lit(KEY_SHARES - 1)).cast("array<bigint>")).alias("_to")))
    same = F.col("_share") == F.col("_to")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    live = sets.join(deletes, same, "left").filter(F.col("_deleted").isNull() | (_order() > F.col("_deleted")))
    return (live.groupBy(*keys).agg(F.max_by(F.struct(*value_cols, F.col("changed_at").alias("updated_at")), _order()).alias("_last"),
                                    F.min_by("changed_at", _order()).alias("created_at"))
            .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in value_cols], "created_at", "_last.updated_at"))


def rating_changes(changes: DataFrame) -> DataFrame:
    return changes_of(changes, "rating")


def valid_rating_change() -> Column:
    return (F.col("op") == "delete") | ((F.col("op") == "put") & F.col("score").between(0, 10))


def rejected_rating_changes(changes: DataFrame) -> DataFrame:
    """Changes that apply_ratings ignores, with the reason: quarantine them."""
    return (rating_changes(changes).filter(~F.coalesce(valid_rating_change(), F.lit(False)))
            .withColumn("reject_reason", F.when(F.col("op") == "put", "score is missing or outside 0-10")
                        .otherwise("unknown operation")))


def apply_ratings(changes: DataFrame) -> DataFrame:
    """Current score per (user_id, film_id): last accepted put wins, delete removes."""
    accepted = rating_changes(changes).filter(F.coalesce(valid_rating_change(), F.lit(False)))
    out = _apply_set_delete(accepted, ["user_id", "film_id"], "put", ["score"])
    return out.select("user_id", "film_id", F.col("score").cast("short").alias("score"), "created_at", "updated_at")


def film_rating_stats(ratings: DataFrame, film_work: DataFrame) -> DataFrame:
    per_film = ratings.groupBy("film_id").agg(F.count(F.lit(1)).alias("total_ratings"),
                                              F.avg("score").alias("average_score"))
    return (film_work.select(F.col("id").alias("film_id")).join(per_film, "film_id", "left")
            .select("film_id", F.coalesce("total_ratings", F.lit(0)).cast("bigint").alias("total_ratings"),
                    F.col("average_score").cast("double").alias("average_score")))


def film_like_stats(ratings: DataFrame) -> DataFrame:
    """Likes (10), dislikes (0) and the mean score rounded half up to 2 places, exactly."""
    agg = ratings.groupBy("film_id").agg(
        F.count_if(F.col("score") == 10).alias("likes"), F.count_if(F.col("score") == 0).alias("dislikes"),
        F.sum(F.col("score").cast("bigint")).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    hundredths = F.expr("(200 * _sum + _n) div (2 * _n)")
    return agg.select("film_id", "likes", "dislikes",
                      (hundredths.cast("decimal(20,0)") / 100).cast("decimal(4,2)").alias("avg_score"))


def user_ratings(ratings: DataFrame, lo: int = 0, hi: int = 10) -> DataFrame:
    return ratings.filter(F.col("score").between(lo, hi)).select("user_id", "film_id", "score")


def apply_bookmarks(changes: DataFrame) -> DataFrame:
    """Live bookmarks: add when absent (the first add wins), delete removes."""
    ops = changes_of(changes, "bookmark").filter(F.col("op").isin("add", "delete"))
    return _apply_set_delete(ops, ["user_id", "film_id"], "add", []).select("user_id", "film_id", "created_at")


def user_bookmarks(bookmarks: DataFrame) -> DataFrame:
    """Per user, newest first (ties by film id), with the position and the user's total."""
    ranked = number_within(bookmarks, ["user_id"], [F.col("created_at").desc(), F.col("film_id").asc()],
                           total="total")
    return ranked.select("user_id", "pos", "film_id", "created_at", "total")


TITLE_MAX = 255
REVIEW_STATE = ("change_id long, changed_at long, op string, review_id string, user_id string, film_id string, accepted boolean, "
                "reject_reason string, title string, text string, created_at long, live boolean")


def _review_fault() -> Column:
    """What is wrong with a change by itself, whatever came before it; NULL if nothing is."""
    create, writes = F.col("op") == "create", F.col("op").isin("create", "patch")
    return (F.when(F.col("review_id").isNull(), "review id is missing")
            .when(create & F.col("film_id").isNull(), "film is missing")
            .when((create & F.col("text").isNull()) | (writes & ~F.col("text").rlike(r"(?U)\S")), "text is empty")
            .when(writes & (F.length("title") > TITLE_MAX), "title is longer than 255 characters")
            .when(~F.col("op").isin("create", "patch", "delete"), "unknown operation"))


def _replay_reviews(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outcome of each change of whole groups in time order. Only a group's live reviews are held, not its changes."""
    group, last, live, of_pair = None, None, {}, {}
    for b in batches:
        out = []
        for r in b.to_pylist():
            if r["g"] != group:
                group, live, of_pair = r["g"], {}, {}
            if r["change_id"] == last:  # delivered again
                continue
            last, rid, pair, reason = r["change_id"], r["review_id"], (r["user_id"], r["film_id"]), None
            review = live.get(rid)
            if r["op"] == "create":
                if pair in of_pair:
                    reason = "user already has a live review of this film"
                elif review:
                    reason = "review id already exists"
                else:
                    review = live[rid] = {k: r[k] for k in ("user_id", "film_id", "title", "text")} | {"created_at": r["changed_at"], "live": True}
                    of_pair[pair] = rid
            elif not review:
                reason = "review is not live"
            elif review["user_id"] != r["user_id"]:
                reason = "only the author may change a review"
            elif r["op"] == "patch":
                review |= {k: r[k] for k in ("title", "text") if r[k] is not None}
            else:
                del live[rid], of_pair[review["user_id"], review["film_id"]]
                review["live"] = False
            state = dict.fromkeys(("title", "text", "created_at", "live")) if reason else review
            out.append({k: r[k] for k in ("change_id", "changed_at", "op", "review_id", "user_id", "film_id")} | state | {"accepted": reason is None, "reject_reason": reason})
        yield pa.RecordBatch.from_pylist(out, schema=REVIEW_ARROW)


REVIEW_ARROW = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}[kind])
                          for name, kind in (c.split() for c in REVIEW_STATE.split(", "))])


def review_groups(creates: DataFrame) -> DataFrame:
    """of_review and g of every created review id: reviews that can affect each other share g.

    A review affects others of its author and film. Where an id was created by
    several authors or for several films, all of their reviews belong together,
    and so on along chains of such ids.
    """
    pair = F.xxhash64("user_id", "film_id")
    by_id = creates.groupBy(F.col("review_id").alias("of_review")).agg(F.min(pair).alias("least"), F.max(pair).alias("most"))
    reused = by_id.filter("least != most").select("of_review", "least")
    links = creates.join(broadcast_if_small(reused, pin=True), F.col("review_id") == F.col("of_review")).select(pair.alias("a"), F.col("least").alias("b"))
    linked = broadcast_if_small(connected_components(links), pin=True)
    return by_id.join(linked, F.col("least") == F.col("node"), "left").select("of_review", F.coalesce("component", "least").alias("g"))


def review_outcomes(changes: DataFrame) -> DataFrame:
    """Every review change with accepted/reject_reason and the state it leaves.

    Changes that are wrong by themselves, or touch an id that nobody created, are
    rejected at once. The others are replayed in (changed_at, change_id) order in
    groups of reviews that can affect each other.
    """
    rv = changes_of(changes, "review").select("change_id", "changed_at", "op", "review_id", "user_id", "film_id", "title", "text", _review_fault().alias("fault"))
    groups = review_groups(rv.filter("fault IS NULL AND op = 'create'"))
    routed = rv.join(groups, (F.col("review_id") == F.col("of_review")) & F.col("fault").isNull(), "left").drop("of_review")
    none = {"title": "string", "text": "string", "created_at": "timestamp", "live": "boolean"}
    rejected = (routed.filter("g IS NULL").dropDuplicates(["change_id"])
                .select("change_id", "changed_at", "op", "review_id", "user_id", "film_id", F.lit(False).alias("accepted"),
                        F.coalesce("fault", F.lit("review does not exist")).alias("reject_reason"), *[F.lit(None).cast(t).alias(c) for c, t in none.items()]))
    known = routed.filter("g IS NOT NULL").drop("fault").withColumn("changed_at", F.unix_micros("changed_at"))
    replayed = known.repartition("g").sortWithinPartitions("g", *ORDER).mapInArrow(_replay_reviews, REVIEW_STATE)
    return replayed.withColumns({c: F.timestamp_micros(c) for c in ("changed_at", "created_at")}).unionByName(rejected)


def apply_reviews(changes: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """Live reviews with their create time and last accepted change time."""
    o = review_outcomes(changes) if outcomes is None else outcomes
    last = (o.filter("accepted")
            .groupBy("review_id")
            .agg(F.max_by(F.struct("live", "user_id", "film_id", "title", "text", "created_at", "changed_at"),
                          _order()).alias("_s")))
    return (last.filter(F.col("_s.live"))
            .select("review_id", F.col("_s.user_id").alias("user_id"), F.col("_s.film_id").alias("film_id"),
                    F.col("_s.title").alias("title"), F.col("_s.text").alias("text"),
                    F.col("_s.created_at").alias("created_at"), F.col("_s.changed_at").alias("updated_at")))


def apply_review_votes(changes: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """Live ±1 votes on live reviews; a vote needs the review live when cast and dies with it."""
    o = review_outcomes(changes) if outcomes is None else outcomes
    review_marks = (o.filter(F.col("accepted") & F.col("op").isin("create", "delete"))
                    .select("review_id", "changed_at", "change_id", F.lit(None).cast("string").alias("user_id"),
                            F.lit(None).cast("string").alias("op"), F.lit(None).cast("short").alias("score"),
                            (F.col("op") == "create").alias("review_live")))
    # an exact repeat of a vote change replays to the same state, so repeats need no pass of their own
    votes = (changes_of(changes, "review_vote")
             .select("review_id", "changed_at", "change_id", "user_id", "op", "score",
                     F.lit(None).cast("boolean").alias("review_live")))
    # a review's marks and votes in time order; a much-voted review spreads over several partitions
    timeline = running_last(review_marks.unionByName(votes), ["review_id"], list(ORDER), {
        "live_now": F.col("review_live"),
        "live_since": F.when(F.col("review_live"), F.struct(*ORDER)),
    })
    accepted = timeline.filter(F.col("op").isNotNull() & (
        (F.col("op") == "delete")
        | ((F.col("op") == "put") & F.col("score").isin(1, -1) & F.coalesce(F.col("live_now"), F.lit(False)))))
    last = (accepted.groupBy("review_id", "user_id")
            .agg(F.max_by(F.struct("op", "score", "live_since"), _order()).alias("_v")))
    reviews = apply_reviews(changes, o).select("review_id")
    current_since = (review_marks.filter("review_live").groupBy("review_id")
                     .agg(F.max(F.struct(*ORDER)).alias("since")))
    return (last.filter(F.col("_v.op") == "put")
            .join(reviews, "review_id", "left_semi")
            .join(current_since, "review_id")
            .filter(F.col("_v.live_since") == F.col("since"))
            .select("review_id", "user_id", F.col("_v.score").cast("short").alias("score")))


def review_vote_totals(reviews: DataFrame, votes: DataFrame) -> DataFrame:
    per = votes.groupBy("review_id").agg(F.count_if(F.col("score") == 1).alias("likes"),
                                          F.count_if(F.col("score") == -1).alias("dislikes"))
    return (reviews.select("review_id", "film_id").join(per, "review_id", "left")
            .select("review_id", "film_id", F.coalesce("likes", F.lit(0)).cast("bigint").alias("likes"),
                    F.coalesce("dislikes", F.lit(0)).cast("bigint").alias("dislikes")))


REVIEW_SORTS = ("created_at", "likes", "rating")


def rank_reviews(totals: DataFrame, reviews: DataFrame, sort: str = "created_at", desc: bool = True) -> DataFrame:
    """A film's reviews by creation time, likes or likes - dislikes; ties by review id; with the film's total."""
    if sort not in REVIEW_SORTS:
        raise ValueError(f"sort must be one of {REVIEW_SORTS}")
    base = (totals.join(reviews.select("review_id", "created_at"), "review_id")
            .withColumn("rating", (F.col("likes") - F.col("dislikes")).cast("bigint")))
    key = F.col(sort).desc() if desc else F.col(sort).asc()
    ranked = number_within(base, ["film_id"], [key, F.col("review_id").asc()], total="total")
    return ranked.select("film_id", "pos", "review_id", "likes", "dislikes", "rating", "created_at", "total")


# Reference SQL (DuckDB) replaying the change log with window functions.
APPLY_RATINGS_SQL = """
WITH c AS (SELECT DISTINCT * FROM content_changes WHERE entity = 'rating'
           AND (op = 'delete' OR (op = 'put' AND score BETWEEN 0 AND 10))),
g AS (SELECT *, sum(CASE WHEN op = 'delete' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id, film_id ORDER BY changed_at, change_id) AS gen FROM c),
last AS (SELECT user_id, film_id, arg_max(op, (changed_at, change_id)) AS op,
                arg_max(score, (changed_at, change_id)) AS score, max(changed_at) AS updated_at,
                max(gen) AS gen FROM g GROUP BY ALL)
SELECT l.user_id, l.film_id, CAST(l.score AS SMALLINT) AS score,
       (SELECT min(changed_at) FROM g WHERE g.user_id = l.user_id AND g.film_id IS NOT DISTINCT FROM l.film_id
          AND g.op = 'put' AND g.gen = l.gen) AS created_at, l.updated_at
FROM last l WHERE l.op = 'put'
"""

FILM_RATING_STATS_SQL = """
WITH r AS (""" + APPLY_RATINGS_SQL + """)
SELECT f.id AS film_id, count(r.score) AS total_ratings, avg(r.score) AS average_score
FROM film_work f LEFT JOIN r ON r.film_id = f.id GROUP BY f.id
"""

FILM_LIKE_STATS_SQL = """
WITH r AS (""" + APPLY_RATINGS_SQL + """)
SELECT film_id, count_if(score = 10) AS likes, count_if(score = 0) AS dislikes,
       CAST(round(CAST(sum(score) AS DECIMAL(38, 10)) / count(*), 2) AS DECIMAL(4, 2)) AS avg_score
FROM r GROUP BY film_id
"""

USER_RATINGS_SQL = "SELECT user_id, film_id, score FROM (" + APPLY_RATINGS_SQL + ") WHERE score BETWEEN 0 AND 10"

APPLY_BOOKMARKS_SQL = """
WITH c AS (SELECT DISTINCT * FROM content_changes WHERE entity = 'bookmark' AND op IN ('add', 'delete')),
g AS (SELECT *, sum(CASE WHEN op = 'delete' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id, film_id ORDER BY changed_at, change_id) AS gen FROM c),
last AS (SELECT user_id, film_id, arg_max(op, (changed_at, change_id)) AS op, max(gen) AS gen FROM g GROUP BY ALL)
SELECT l.user_id, l.film_id,
       (SELECT min(changed_at) FROM g WHERE g.user_id = l.user_id AND g.film_id IS NOT DISTINCT FROM l.film_id
          AND g.op = 'add' AND g.gen = l.gen) AS created_at
FROM last l WHERE l.op = 'add'
"""

USER_BOOKMARKS_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, film_id) AS pos, film_id,
       created_at, count(*) OVER (PARTITION BY user_id) AS total
FROM (""" + APPLY_BOOKMARKS_SQL + """)
"""
