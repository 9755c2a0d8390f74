"""Catalog to search documents: change detection, nested documents, upsert, listings.

Link tables are aggregated per film on their own (one shuffle each) and then
left-joined to the films, so a person in very many films or a popular genre
is only a join key on the small side, never a row multiplier.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.functions import times
from reelpulse.operators.keyed import check_page, global_positions, page_bounds, top_k_per_group

ROLES = ("actor", "writer", "director")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

PERSON_REF = T.ArrayType(T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]))
DOCUMENT_FIELDS = ("id", "title", "description", "imdb_rating", "genres", "actors", "writers", "directors",
                   "actors_names", "writers_names", "directors_names")


def film_change_times(film_work: DataFrame, genre_film_work: DataFrame, genre: DataFrame,
                      person_film_work: DataFrame, person: DataFrame) -> DataFrame:
    """Latest change per film: its row, its link rows, and the genres and persons it links to."""
    def link_times(links: DataFrame, ref: DataFrame, ref_key: str) -> DataFrame:
        refs = ref.select(F.col("id").alias(ref_key), F.col("modified").alias("_ref_modified"))
        return (links.join(refs, ref_key, "left")
                .groupBy(F.col("film_work_id").alias("film_id"))
                .agg(F.greatest(F.max("created"), F.max("_ref_modified")).alias("_t")))

    parts = [link_times(genre_film_work, genre, "genre_id"), link_times(person_film_work, person, "person_id")]
    out = film_work.select(F.col("id").alias("film_id"), F.col("modified").alias("changed_at"))
    for i, p in enumerate(parts):
        out = (out.join(p.withColumnRenamed("_t", f"_t{i}"), "film_id", "left")
               .withColumn("changed_at", F.greatest("changed_at", f"_t{i}")).drop(f"_t{i}"))
    return out


def changed_films(change_times: DataFrame, since=EPOCH, until=times.DEFAULT_AS_OF) -> DataFrame:
    """Films with ``since < changed_at <= until``."""
    return change_times.filter((F.col("changed_at") > times.ts(since)) & (F.col("changed_at") <= times.ts(until)))


def _refs(links: DataFrame, ref: DataFrame, ref_key: str, name_col: str) -> DataFrame:
    """(film_id, ref_id, name, [role]) for links to rows of ``ref`` that exist."""
    names = ref.select(F.col("id").alias(ref_key), F.col(name_col).alias("name"))
    return links.withColumnRenamed("film_work_id", "film_id").join(names, ref_key)


def _collect(cond: Column | None, id_col: str) -> Column:
    item = F.struct(F.col(id_col).alias("id"), F.col("name"))
    return F.collect_list(item if cond is None else F.when(cond, item))


def film_documents(film_work: DataFrame, genre_film_work: DataFrame, genre: DataFrame,
                   person_film_work: DataFrame, person: DataFrame, films: DataFrame | None = None) -> DataFrame:
    """One nested search document per film (or per film id in ``films``); empty lists are []."""
    base = film_work.select("id", "title", "description", F.col("rating").alias("imdb_rating"))
    if films is not None:
        base = base.join(films.select(F.col("film_id").alias("id")).distinct(), "id", "left_semi")
    genres = (_refs(genre_film_work, genre, "genre_id", "name")
              .groupBy("film_id").agg(_collect(None, "genre_id").alias("genres")))
    people = (_refs(person_film_work, person, "person_id", "full_name")
              .groupBy("film_id")
              .agg(*[_collect(F.col("role") == r, "person_id").alias(f"{r}s") for r in ROLES]))
    docs = (base.join(genres.withColumnRenamed("film_id", "id"), "id", "left")
            .join(people.withColumnRenamed("film_id", "id"), "id", "left"))
    empty = F.lit([]).cast(PERSON_REF)
    lists = {c: F.coalesce(F.col(c), empty) for c in ("genres", "actors", "writers", "directors")}
    return docs.select(
        "id", "title", "description", "imdb_rating", *[lists[c].alias(c) for c in lists],
        *[F.transform(lists[f"{r}s"], lambda p: p["name"]).alias(f"{r}s_names") for r in ROLES])


def check_document_fields(docs: DataFrame) -> None:
    """Reject documents with fields outside the search mapping."""
    extra = [c for c in docs.columns if c not in DOCUMENT_FIELDS]
    if extra:
        raise ValueError(f"fields outside the document mapping: {extra}")


def upsert_documents(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace stored documents by id with incoming ones; stored documents without a match stay."""
    check_document_fields(incoming)
    cols = [c for c in stored.columns if c in incoming.columns]
    kept = stored.join(incoming.select("id"), "id", "left_anti")
    return kept.select(*cols).unionByName(incoming.select(*cols))


def _names(links: DataFrame, ref: DataFrame, ref_key: str, name_col: str, cond: Column | None,
           out: str) -> DataFrame:
    rows = _refs(links, ref, ref_key, name_col)
    if cond is not None:
        rows = rows.filter(cond)
    return rows.groupBy("film_id").agg(F.array_sort(F.collect_set("name")).alias(out))


def flat_films(film_work: DataFrame, genre_film_work: DataFrame, genre: DataFrame,
               person_film_work: DataFrame, person: DataFrame) -> DataFrame:
    """Films with sorted distinct names per genre and role; [] when none; '' for a missing description."""
    parts = [_names(genre_film_work, genre, "genre_id", "name", None, "genres")]
    parts += [_names(person_film_work, person, "person_id", "full_name", F.col("role") == r, f"{r}s")
              for r in ("actor", "director", "writer")]
    out = film_work.select(F.col("id").alias("film_id"), "title",
                           F.coalesce("description", F.lit("")).alias("description"), "creation_date",
                           "rating", "type")
    for p in parts:
        out = out.join(p, "film_id", "left")
    empty = F.lit([]).cast("array<string>")
    return out.select(F.col("film_id").alias("id"), "title", "description", "creation_date", "rating", "type",
                      *[F.coalesce(c, empty).alias(c) for c in ("genres", "actors", "directors", "writers")])


def film_listing(flat: DataFrame, page_size: int = 50) -> DataFrame:
    """Newest first (missing dates first), then title and id; positions and pages of ``page_size``."""
    order = [F.col("creation_date").desc_nulls_first(), F.col("title").asc(), F.col("id").asc()]
    ranked = global_positions(flat, order)
    return ranked.select("id", "pos", F.ceil(F.col("pos") / page_size).cast("bigint").alias("page"), "title",
                         "description", "creation_date", "rating", "type", "genres", "actors", "directors",
                         "writers")


def catalog_filter(film_work: DataFrame, genre_film_work: DataFrame, genre: DataFrame, text: str | None = "star",
                   film_type: str | None = "movie", genre_name: str | None = "Drama") -> DataFrame:
    """Case-insensitive substring search over title, description and id, with type and genre filters."""
    links = _refs(genre_film_work, genre, "genre_id", "name")
    names = links.groupBy("film_id").agg(F.collect_list("name").alias("_names"))
    films = film_work.withColumnRenamed("id", "film_id")
    if text:
        needle = text.lower()
        films = films.filter(F.lower("title").contains(needle) | F.lower("description").contains(needle)
                             | F.lower("film_id").contains(needle))
    if film_type is not None:
        films = films.filter(F.col("type") == film_type)
    if genre_name is not None:
        films = films.join(links.filter(F.col("name") == genre_name).select("film_id").distinct(), "film_id",
                           "left_semi")
    return (films.join(names, "film_id", "left")
            .select(F.col("film_id").alias("id"), "title", "type", "rating",
                    F.array_join(F.array_sort(F.coalesce("_names", F.lit([]).cast("array<string>"))), ",")
                    .alias("genres_text")))


SORT_FIELDS = ("imdb_rating", "title")


def parse_sort(sort: str) -> tuple[str, bool]:
    """'-field' is descending, '+field' or 'field' ascending."""
    desc = sort.startswith("-")
    name = sort.lstrip("+-")
    if name not in SORT_FIELDS:
        raise ValueError(f"sort field must be one of {SORT_FIELDS}, got {sort!r}")
    return name, desc


def search_names(genre: DataFrame, person: DataFrame, text: str) -> DataFrame:
    """Genres and persons whose name contains ``text``, taken literally and without regard to case."""
    names = (genre.select(F.lit("genre").alias("kind"), "id", "name")
             .unionByName(person.select(F.lit("person").alias("kind"), "id", F.col("full_name").alias("name"))))
    return names.filter(F.contains(F.lower("name"), F.lower(F.lit(text))))


def rated_films(film_work: DataFrame) -> DataFrame:
    return film_work.select("id", "title", F.col("rating").alias("imdb_rating"))


def sort_order(sort: str = "-imdb_rating") -> list[Column]:
    """The sort field with NULLs last either way, then id."""
    field, desc = parse_sort(sort)
    return [F.col(field).desc_nulls_last() if desc else F.col(field).asc_nulls_last(), F.col("id").asc()]


def list_films(film_work: DataFrame, genre_film_work: DataFrame, genre: DataFrame, genre_name: str | None = "Drama",
               sort: str = "-imdb_rating") -> DataFrame:
    """All films or one genre's, numbered in ``sort_order``."""
    order, films = sort_order(sort), rated_films(film_work)
    if genre_name is not None:
        members = (_refs(genre_film_work, genre, "genre_id", "name").filter(F.col("name") == genre_name)
                   .select(F.col("film_id").alias("id")).distinct())
        films = films.join(members, "id", "left_semi")
    return global_positions(films, order).select("pos", "id", "title", "imdb_rating")


def paginate(listing: DataFrame, page: int = 2, size: int = 50, order: Sequence[Column | str] = ("pos",)) -> DataFrame:
    """One page of films in ``order``, with positions, the total row count and page count.

    Each task keeps no more rows than the page and those before it; only the page's own rows are numbered.
    """
    check_page(page, size)
    before = page_bounds(page, size)[0] - 1
    rows = listing.orderBy(*order).offset(before).limit(size)
    pos = F.row_number().over(Window.orderBy(*order)) + F.lit(before).cast("bigint")
    total = listing.agg(F.count(F.lit(1)).alias("total"))
    return (rows.withColumn("pos", pos).crossJoin(F.broadcast(total))
            .select("pos", "id", "imdb_rating", "total",
                    F.greatest(F.lit(1), F.ceil(F.col("total") / size)).cast("bigint").alias("total_pages")))


def similar_films(film_work: DataFrame, genre_film_work: DataFrame, genre: DataFrame, seeds: DataFrame,
                  k: int = 10) -> DataFrame:
    """For each seed, the k best-rated other films sharing a genre (NULL ratings last, ties by id).

    Each genre is cut to its k + 1 best films first: any film in a seed's top
    k ranks at most k + 1 in a genre it shares with the seed.
    """
    links = _refs(genre_film_work, genre, "genre_id", "name").select("film_id", "genre_id").distinct()
    rated = film_work.select(F.col("id").alias("film_id"), "rating")
    order = [F.col("rating").desc_nulls_last(), F.col("film_id").asc()]
    best = top_k_per_group(links.join(rated, "film_id"), ["genre_id"], order, k + 1, pos="_gpos")
    seed_genres = seeds.select(F.col("film_id").alias("seed_id")).distinct().join(
        links.withColumnRenamed("film_id", "seed_id"), "seed_id")
    candidates = (seed_genres.join(best.select("genre_id", "film_id", "rating"), "genre_id")
                  .filter(F.col("film_id") != F.col("seed_id"))
                  .select("seed_id", "film_id", "rating").distinct())
    return (top_k_per_group(candidates, ["seed_id"], order, k)
            .select("seed_id", F.col("pos").cast("int").alias("pos"), "film_id", "rating"))


def most_viewed(events: DataFrame, n: int = 20) -> DataFrame:
    """The n films with the most view events; ties by film id."""
    counts = (events.filter((F.col("event_type") == "view") & F.col("film_id").isNotNull())
              .groupBy("film_id").agg(F.count(F.lit(1)).alias("views")))
    return counts.orderBy(F.col("views").desc(), F.col("film_id").asc()).limit(n)


def film_details(docs: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Documents looked up by id, with ``uuid`` for ids and ``full_name`` for persons."""
    if ids is not None:
        docs = docs.join(ids.select(F.col("id")).distinct(), "id", "left_semi")

    def persons(c: str) -> Column:
        return F.transform(c, lambda p: F.struct(p["id"].alias("uuid"), p["name"].alias("full_name")))

    return docs.select(F.col("id").alias("uuid"), "title", "imdb_rating", "description",
                       F.transform("genres", lambda g: F.struct(g["id"].alias("uuid"), g["name"].alias("name")))
                       .alias("genres"),
                       persons("actors").alias("actors"), persons("writers").alias("writers"),
                       persons("directors").alias("directors"))


# Reference SQL (DuckDB) for the catalog jobs at their default parameters.
FILM_CHANGE_TIMES_SQL = """
WITH t AS (
  SELECT id AS film_id, modified AS ts FROM film_work
  UNION ALL SELECT film_work_id, created FROM genre_film_work
  UNION ALL SELECT film_work_id, created FROM person_film_work
  UNION ALL SELECT l.film_work_id, g.modified FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
  UNION ALL SELECT l.film_work_id, p.modified FROM person_film_work l JOIN person p ON p.id = l.person_id)
SELECT f.id AS film_id, max(t.ts) AS changed_at FROM film_work f JOIN t ON t.film_id = f.id GROUP BY f.id
"""

CHANGED_FILMS_SQL = """
SELECT * FROM (""" + FILM_CHANGE_TIMES_SQL + """)
WHERE changed_at > TIMESTAMPTZ '2026-11-01 00:00:00+00' AND changed_at <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
"""

FILM_LISTING_SQL = """
WITH n AS (
  SELECT f.id,
    COALESCE((SELECT list_sort(list(DISTINCT g.name)) FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
              WHERE l.film_work_id = f.id), []) AS genres,
    COALESCE((SELECT list_sort(list(DISTINCT p.full_name)) FROM person_film_work l JOIN person p ON p.id = l.person_id
              WHERE l.film_work_id = f.id AND l.role = 'actor'), []) AS actors,
    COALESCE((SELECT list_sort(list(DISTINCT p.full_name)) FROM person_film_work l JOIN person p ON p.id = l.person_id
              WHERE l.film_work_id = f.id AND l.role = 'director'), []) AS directors,
    COALESCE((SELECT list_sort(list(DISTINCT p.full_name)) FROM person_film_work l JOIN person p ON p.id = l.person_id
              WHERE l.film_work_id = f.id AND l.role = 'writer'), []) AS writers
  FROM film_work f)
SELECT f.id, row_number() OVER w AS pos, CAST(ceil(row_number() OVER w / 50) AS BIGINT) AS page, f.title,
       COALESCE(f.description, '') AS description, f.creation_date, f.rating, f.type, n.genres, n.actors,
       n.directors, n.writers
FROM film_work f JOIN n ON n.id = f.id
WINDOW w AS (ORDER BY f.creation_date DESC NULLS FIRST, f.title, f.id)
"""

CATALOG_FILTER_SQL = """
SELECT f.id, f.title, f.type, f.rating,
       (SELECT string_agg(g.name, ',' ORDER BY g.name) FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
        WHERE l.film_work_id = f.id) AS genres_text
FROM film_work f
WHERE (lower(f.title) LIKE '%star%' OR lower(f.description) LIKE '%star%' OR lower(f.id) LIKE '%star%')
  AND f.type = 'movie'
  AND EXISTS (SELECT 1 FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
              WHERE l.film_work_id = f.id AND g.name = 'Drama')
"""

LIST_FILMS_SQL = """
SELECT row_number() OVER (ORDER BY f.rating DESC NULLS LAST, f.id) AS pos, f.id, f.title, f.rating AS imdb_rating
FROM film_work f
WHERE EXISTS (SELECT 1 FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
              WHERE l.film_work_id = f.id AND g.name = 'Drama')
"""

PAGINATE_FILMS_SQL = """
WITH l AS (SELECT row_number() OVER (ORDER BY rating DESC NULLS LAST, id) AS pos, id, rating AS imdb_rating
           FROM film_work)
SELECT pos, id, imdb_rating, (SELECT count(*) FROM film_work) AS total,
       CAST(greatest(1, ceil((SELECT count(*) FROM film_work) / 50)) AS BIGINT) AS total_pages
FROM l WHERE pos BETWEEN 51 AND 100
"""

SIMILAR_FILMS_SQL = """
WITH seeds AS (SELECT film_id AS seed_id FROM user_events WHERE event_type = 'view' AND film_id IS NOT NULL
               GROUP BY film_id ORDER BY count(*) DESC, film_id LIMIT 20),
links AS (SELECT l.film_work_id AS film_id, l.genre_id FROM genre_film_work l JOIN genre g ON g.id = l.genre_id),
cand AS (SELECT DISTINCT s.seed_id, o.film_id FROM seeds s JOIN links a ON a.film_id = s.seed_id
         JOIN links o ON o.genre_id = a.genre_id WHERE o.film_id <> s.seed_id)
SELECT seed_id, CAST(pos AS INTEGER) AS pos, film_id, rating FROM (
  SELECT c.seed_id, c.film_id, f.rating,
         row_number() OVER (PARTITION BY c.seed_id ORDER BY f.rating DESC NULLS LAST, c.film_id) AS pos
  FROM cand c JOIN film_work f ON f.id = c.film_id) WHERE pos <= 10
"""

SEARCH_NAMES_SQL = """
SELECT 'genre' AS kind, id, name FROM genre WHERE contains(lower(name), 'ma')
UNION ALL SELECT 'person', id, full_name FROM person WHERE contains(lower(full_name), 'ma')
"""
