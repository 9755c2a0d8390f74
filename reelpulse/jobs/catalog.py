"""Jobs over the film catalog: change detection, search documents, listings and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions import times
from reelpulse.plans import catalog, logs, search
from reelpulse.sources import store
from reelpulse.sources.tables import Tables


def _catalog(t: Tables) -> tuple[DataFrame, ...]:
    return t.film_work, t.genre_film_work, t.genre, t.person_film_work, t.person


def film_change_times(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.film_change_times(*_catalog(Tables(spark, folder)))


def changed_films(spark: SparkSession, folder: str, since="2026-11-01 00:00:00",
                  until=times.DEFAULT_AS_OF) -> DataFrame:
    return catalog.changed_films(film_change_times(spark, folder), since, until)


def film_documents(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.film_documents(*_catalog(Tables(spark, folder)))


def film_listing(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.film_listing(catalog.flat_films(*_catalog(Tables(spark, folder))))


def catalog_filter(spark: SparkSession, folder: str, text: str | None = "star", film_type: str | None = "movie",
                   genre: str | None = "Drama") -> DataFrame:
    t = Tables(spark, folder)
    return catalog.catalog_filter(t.film_work, t.genre_film_work, t.genre, text, film_type, genre)


def list_films(spark: SparkSession, folder: str, genre: str | None = "Drama", sort: str = "-imdb_rating") -> DataFrame:
    t = Tables(spark, folder)
    return catalog.list_films(t.film_work, t.genre_film_work, t.genre, genre, sort)


def paginate_films(spark: SparkSession, folder: str, page: int = 2, size: int = 50) -> DataFrame:
    return catalog.paginate(catalog.rated_films(Tables(spark, folder).film_work), page, size, catalog.sort_order())


def similar_films(spark: SparkSession, folder: str, seeds: int = 20, k: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.similar_films(t.film_work, t.genre_film_work, t.genre, catalog.most_viewed(t.user_events, seeds), k)


def film_details(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.film_details(film_documents(spark, folder))


def build_text_index(spark: SparkSession, folder: str) -> DataFrame:
    return search.build_text_index(film_documents(spark, folder))


def search_films(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Film search for every distinct search text found in the proxy access logs."""
    t = Tables(spark, folder)
    docs = store.materialize(catalog.film_documents(*_catalog(t)))
    postings = store.materialize(search.build_text_index(docs))
    queries = search.search_queries_from_access_logs(logs.parse_access_logs(t.container_logs))
    return search.search_films(postings, docs, queries, k)


def fuzzy_terms(spark: SparkSession, folder: str, terms=("starrr", "ehco", "город", "ab")) -> DataFrame:
    return search.fuzzy_terms(Tables(spark, folder).film_work, terms)


def changed_documents(spark: SparkSession, folder: str, since=catalog.EPOCH, until=times.DEFAULT_AS_OF) -> DataFrame:
    """Documents of the films changed in (since, until]."""
    t = Tables(spark, folder)
    changed = catalog.changed_films(catalog.film_change_times(*_catalog(t)), since, until)
    return catalog.film_documents(*_catalog(t), films=changed.select("film_id"))


def sync_film_search_index(spark: SparkSession, folder: str, since=None, until=times.DEFAULT_AS_OF,
                           store_root: str | None = None) -> DataFrame:
    """One incremental pass: documents of films changed since the stored mark, upserted with their postings.

    ``since`` defaults to the stored mark, or the epoch for a new store.
    Without ``store_root`` each call starts a new store, so it is a first pass.
    """
    root = store_root or store.fresh_folder(spark, "search_index")
    index = search.SearchIndexStore(spark, root)
    start = since if since is not None else (index.stored_mark() or catalog.EPOCH)
    docs = changed_documents(spark, folder, start, until)
    index.sync(docs, until)
    return docs


def search_names(spark: SparkSession, folder: str, text: str = "ma") -> DataFrame:
    t = Tables(spark, folder)
    return catalog.search_names(t.genre, t.person, text)
