"""Dimension snapshots: genres, films, users, calendar and the send log.

Each function returns the whole snapshot; storing replaces the previous one.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions import times

# Age bands of the segment code: (upper bound inclusive, label); above the last bound is 55+.
AGE_BANDS = ((17, "0-17"), (24, "18-24"), (34, "25-34"), (44, "35-44"), (54, "45-54"))
OLDEST_BAND = "55+"

DEFAULT_CALENDAR_START = date(2020, 1, 1)
DEFAULT_CALENDAR_END = date(2030, 12, 31)


def dim_genres(genre: DataFrame) -> DataFrame:
    return genre.select(F.col("id").cast("string").alias("genre_id"), F.col("name"))


def film_genre_links(genre_film_work: DataFrame, genre: DataFrame) -> DataFrame:
    """(film_id, genre_id, name): one row per link to a genre that exists."""
    return (genre_film_work.select(F.col("film_work_id").alias("film_id"), "genre_id")
            .join(genre.select(F.col("id").alias("genre_id"), "name"), "genre_id"))


def dim_films(film_work: DataFrame, genre_film_work: DataFrame, genre: DataFrame,
              as_of=times.DEFAULT_AS_OF, new_days: int = 30) -> DataFrame:
    names = (film_genre_links(genre_film_work, genre)
             .groupBy("film_id").agg(F.array_sort(F.collect_list("name")).alias("genres")))
    today = times.day_of(as_of)
    is_new = F.coalesce(F.col("creation_date") > F.lit(today - timedelta(days=new_days)), F.lit(False))
    return (film_work.select(F.col("id").alias("film_id"), "title", "type", "creation_date", "rating")
            .join(names, "film_id", "left")
            .select("film_id", "title", "type", "creation_date", "rating", is_new.alias("is_new"), "genres"))


def age_band(age: Column) -> Column:
    expr = None
    for upper, label in AGE_BANDS:
        expr = F.when(age <= upper, label) if expr is None else expr.when(age <= upper, label)
    return F.when(age.isNull(), None).otherwise(expr.otherwise(OLDEST_BAND))


def segment_code(gender: Column, age: Column, country: Column) -> Column:
    """``gender_band_country`` with X for each NULL part; values are used as stored."""
    return F.concat_ws("_", F.coalesce(gender, F.lit("X")), F.coalesce(age_band(age), F.lit("X")),
                       F.coalesce(country, F.lit("X")))


def dim_users(app_users: DataFrame) -> DataFrame:
    return app_users.select(
        F.col("id").alias("user_id"), "gender", "age", "country",
        segment_code(F.col("gender"), F.col("age"), F.col("country")).alias("segment_code"),
        F.col("created_at").alias("registered_at"), "is_demo")


def dim_date(spark: SparkSession, start: date = DEFAULT_CALENDAR_START, end: date = DEFAULT_CALENDAR_END,
             holidays: DataFrame | None = None) -> DataFrame:
    """A gap-free calendar from ``start`` to ``end``; ISO weeks, Monday = 1, Saturday and Sunday are weekend.

    ``holidays`` is an optional frame with a ``date`` column; dates in it are holidays.
    """
    days = (spark.range(0, (end - start).days + 1)
            .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")))
    dow = (F.weekday("date") + 1)
    cal = days.select(
        "date",
        F.year("date").cast("int").alias("year"), F.quarter("date").cast("int").alias("quarter"),
        F.month("date").cast("int").alias("month"), F.dayofmonth("date").cast("int").alias("day"),
        dow.cast("int").alias("day_of_week"), F.weekofyear("date").cast("int").alias("week_of_year"),
        (dow >= 6).alias("is_weekend"))
    if holidays is None:
        return cal.withColumn("is_holiday", F.lit(False))
    marks = holidays.select("date").distinct().withColumn("is_holiday", F.lit(True))
    return (cal.join(marks, "date", "left")
            .withColumn("is_holiday", F.coalesce("is_holiday", F.lit(False))))


def dispatch_audit(history: DataFrame, rules: DataFrame) -> DataFrame:
    """Sends joined to their rule definitions: rule code and id, user, time, channel; repeats kept."""
    return (history.join(rules.select(F.col("id").alias("rule_id"), F.col("code").alias("rule_code")),
                         "rule_id")
            .select("rule_code", "rule_id", "user_id", "sent_at", "channel"))


# Reference SQL (DuckDB, tables as views under their names) for checking the jobs above.
DIM_DATE_SQL = """
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) AS INTEGER) AS day_of_week,
       CAST(week(d) AS INTEGER) AS week_of_year, isodow(d) >= 6 AS is_weekend,
       CAST(d AS DATE) IN (SELECT day FROM staff_settings WHERE kind = 'holiday' AND day IS NOT NULL) AS is_holiday
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) t(d)
"""

DIM_GENRES_SQL = "SELECT CAST(id AS VARCHAR) AS genre_id, name FROM genre"

DIM_FILMS_SQL = """
SELECT f.id AS film_id, f.title, f.type, f.creation_date, f.rating,
       COALESCE(f.creation_date > DATE '2026-12-01' - INTERVAL 30 DAY, FALSE) AS is_new,
       (SELECT list_sort(list(g.name)) FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
        WHERE l.film_work_id = f.id) AS genres
FROM film_work f
"""

DIM_USERS_SQL = """
SELECT id AS user_id, gender, age, country,
       concat_ws('_', COALESCE(gender, 'X'),
                 CASE WHEN age IS NULL THEN 'X' WHEN age < 18 THEN '0-17' WHEN age <= 24 THEN '18-24'
                      WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54'
                      ELSE '55+' END,
                 COALESCE(country, 'X')) AS segment_code,
       created_at AS registered_at, is_demo
FROM app_users
"""
