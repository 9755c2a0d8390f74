"""Film search: a postings index, fuzzy term expansion and BM25 ranking.

The index is a table ``(field, term, id, tf, field_len)``. Query terms meet
it through equi-joins on (field, term); fuzzy expansion joins query terms to
the vocabulary on forms with letters left out and checks those pairs exactly.
A query term counts by its best variant in a document. Each field's BM25 score
is summed over query terms, the best field wins, and each query keeps its top
hits.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.functions import text, times, urls
from reelpulse.plans.catalog import check_document_fields
from reelpulse.operators.joins import broadcast_if_small
from reelpulse.operators.keyed import latest_per_key, top_k_per_group
from reelpulse.sources.store import materialize
from reelpulse.streaming.deltas import BatchTable

# Searchable text fields and their boosts.
FIELD_BOOSTS = {"title": 3.0, "description": 1.0, "actors_names": 1.0, "writers_names": 1.0,
                "directors_names": 1.0}
K1 = 1.2
B = 0.75


def field_texts(docs: DataFrame, fields: Sequence[str] = tuple(FIELD_BOOSTS)) -> DataFrame:
    """(id, field, value) rows; list fields give one row per entry."""
    parts = []
    for f in fields:
        dtype = docs.schema[f].dataType.simpleString()
        value = F.explode_outer(f) if dtype.startswith("array") else F.col(f)
        parts.append(docs.select("id", F.lit(f).alias("field"), value.alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def analyzed_terms(rows: DataFrame, key_cols: Sequence[str], text_col: str) -> DataFrame:
    """(key..., term) for every token that survives analysis; stemming runs once per distinct token."""
    toks = (rows.select(*key_cols, F.explode(text.tokens(F.col(text_col))).alias("token"))
            .filter(~F.col("token").isin(*text.ENGLISH_STOP_WORDS, *text.RUSSIAN_STOP_WORDS)))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # an explicit partition count keeps the Python stemming spread over tasks (AQE would
    # coalesce the small distinct into one)
    vocab = (toks.select("token").distinct().repartition(parts)
             .withColumn("term", text.analyze_tokens("token")))
    return toks.join(vocab.filter(F.col("term").isNotNull()), "token").select(*key_cols, "term")


def build_text_index(docs: DataFrame, fields: Sequence[str] = tuple(FIELD_BOOSTS)) -> DataFrame:
    """Postings (field, term, id, tf, field_len)."""
    terms = analyzed_terms(field_texts(docs, fields), ["id", "field"], "value")
    tf = terms.groupBy("field", "term", "id").agg(F.count(F.lit(1)).alias("tf"))
    # the field length is the sum of its term frequencies: one pass, no second scan of the tokens
    field_len = F.sum("tf").over(Window.partitionBy("field", "id"))
    return tf.select("field", "term", "id", "tf", field_len.alias("field_len"))


def term_statistics(postings: DataFrame) -> DataFrame:
    """(field, term, df, occurrences): documents with the term in the field, and how often it stands there."""
    return postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("occurrences"))


def shortened_forms(term: Column, most: Column) -> Column:
    """The term and its forms with up to ``most`` (at most 2) letters left out."""

    def without_one(t: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    one = F.when((most >= 1) & (F.length(term) > 0), without_one(term)).otherwise(F.array().cast("array<string>"))
    two = F.when(most >= 2, F.flatten(F.transform(F.filter(one, lambda t: F.length(t) > 0), without_one))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(term), one, two))


def fuzzy_expand(query_terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(query_term, term, distance) for vocabulary terms within the automatic edit allowance.

    ``query_terms`` has a ``query_term`` column; ``vocabulary`` a ``term`` column.
    Terms within n edits agree once up to n letters are left out of each, so
    only terms that share such a form are compared.
    """
    allowed = text.auto_fuzziness(F.length("query_term"))
    q = query_terms.select("query_term").distinct().withColumn("_allowed", allowed) \
        .withColumn("_form", F.explode(shortened_forms(F.col("query_term"), F.col("_allowed"))))
    # Query terms up to two letters longer may reach a term, with what their length allows.
    v = vocabulary.select("term").distinct().withColumn(
        "_form", F.explode(shortened_forms(F.col("term"), text.auto_fuzziness(F.length("term") + 2))))
    pairs = q.join(v, "_form").select("query_term", "_allowed", "term").distinct()
    return (pairs.withColumn("distance", text.osa_distances("query_term", "term"))
            .filter(F.col("distance") <= F.col("_allowed"))
            .select("query_term", "term", "distance"))


def title_vocabulary(film_work: DataFrame) -> DataFrame:
    return film_work.select(F.explode(text.words(F.col("title"))).alias("term")).distinct()


def fuzzy_terms(film_work: DataFrame, terms: Sequence[str] = ("starrr", "ehco", "город", "ab")) -> DataFrame:
    spark = film_work.sparkSession
    q = spark.createDataFrame([(t.lower(),) for t in terms], "query_term string")
    return fuzzy_expand(q, title_vocabulary(film_work))


def search_films(postings: DataFrame, docs: DataFrame, queries: DataFrame, k: int = 10,
                 fuzzy: bool = True) -> DataFrame:
    """Top ``k`` documents per query (query_id, text): BM25 per field, boosted, best field wins.

    Returns (query_id, text, pos, id, title, score); scores are rounded to 6 places
    before ranking so ties break by id deterministically.
    """
    statistics = materialize(term_statistics(postings))
    qterms = analyzed_terms(queries, ["query_id"], "text").distinct()
    if fuzzy:
        # a variant counts for less the more of the query term it changes
        closeness = 1 - F.col("distance") / F.length("query_term")
        expanded = (fuzzy_expand(qterms.withColumnRenamed("term", "query_term"), statistics.select("term"))
                    .select(F.col("query_term").alias("qterm"), "term", closeness.alias("closeness")))
    else:
        expanded = qterms.select(F.col("term").alias("qterm"), "term", F.lit(1.0).alias("closeness")).distinct()
    wanted = broadcast_if_small(qterms.withColumnRenamed("term", "qterm").join(expanded, "qterm"), pin=True)
    # one row per field: the documents and the mean length, which counts documents without the field as empty
    fields = (statistics.groupBy("field").agg(F.sum("occurrences").alias("_total"))
              .crossJoin(F.broadcast(docs.agg(F.count(F.lit(1)).alias("doc_count"))))
              .select("field", "doc_count", (F.col("_total") / F.col("doc_count")).alias("avg_len")))
    boosts = F.create_map(*[x for f, b in FIELD_BOOSTS.items() for x in (F.lit(f), F.lit(b))])
    idf = F.log1p((F.col("doc_count") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    terms = broadcast_if_small(statistics.join(wanted.select("term").distinct(), "term").join(F.broadcast(fields), "field")
                               .select("field", "term", "avg_len", (idf * boosts[F.col("field")]).alias("weight")), pin=True)
    norm = F.col("tf") + K1 * (1 - B + B * F.col("field_len") / F.col("avg_len"))
    # Only postings of wanted terms are scored. They are then spread by document, so that a common
    # term is shared by all tasks and the sums below find each document's rows together.
    parts = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = (postings.join(terms, ["field", "term"])
              .select("field", "term", "id", (F.col("weight") * F.col("tf") * (K1 + 1) / norm).alias("s"))
              .repartition(parts, "id"))
    hits = scored.join(wanted, "term")
    per_term = hits.groupBy("query_id", "id", "field", "qterm").agg(F.max(F.col("s") * F.col("closeness")).alias("s"))
    per_field = per_term.groupBy("query_id", "id", "field").agg(F.sum("s").alias("s"))
    best = per_field.groupBy("query_id", "id").agg(F.round(F.max("s"), 6).alias("score"))
    ranked = top_k_per_group(best, ["query_id"], [F.col("score").desc(), F.col("id").asc()], k)
    return (ranked.join(docs.select("id", "title"), "id").join(queries.select("query_id", "text"), "query_id")
            .select("query_id", "text", "pos", "id", "title", "score"))


def search_queries_from_access_logs(access: DataFrame) -> DataFrame:
    """(query_id, text): distinct film search texts requested through the proxy."""
    raw = (access.filter(F.col("request_uri").startswith("/api/v1/films/search"))
           .select(urls.raw_param(urls.query_string(F.col("request_uri")), "query").alias("_raw"))
           .filter(F.col("_raw").isNotNull()))
    q = urls.decode_columns(raw, {"text": "_raw"}).select("text").filter(F.col("text").isNotNull()).distinct()
    return q.select(F.sha2(F.col("text"), 256).substr(1, 16).alias("query_id"), "text")


def query_frame(spark: SparkSession, texts: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "query_id string, text string")


class SearchIndexStore:
    """Stored search documents, each with its own postings, and the sync high-water mark.

    A sync writes only the changed films. Documents, postings and mark count from
    one moment, so a pass that fails is simply repeated from the old mark. Reads
    take each film from the last pass that wrote it; every ``compact_after``
    passes the changed films are merged with the others.
    """

    def __init__(self, spark: SparkSession, root: str, compact_after: int = 100):
        self.films = BatchTable(spark, f"{root}/films")
        self.compact_after = compact_after

    def stored_mark(self) -> datetime | None:
        """The UTC time up to which changes are indexed."""
        mark = self.films.manifest().notes.get("until_us")
        return None if mark is None else datetime(1970, 1, 1) + timedelta(microseconds=mark)

    def sync(self, changed_docs: DataFrame, until) -> None:
        """Add or replace the documents of changed films; no film is ever removed."""
        check_document_fields(changed_docs)
        number = self.films.manifest().last_batch + 1
        terms = (build_text_index(changed_docs).groupBy("id")
                 .agg(F.collect_list(F.struct("field", "term", "tf", "field_len")).alias("terms")))
        rows = changed_docs.join(terms, "id", "left").withColumn("pass", F.lit(number))
        mark = (times.to_instant(until) - times.to_instant("1970-01-01")) // timedelta(microseconds=1)
        self.films.add(self.films.store(rows), rows.schema, number, until_us=mark)
        if number and len(self.films.manifest().fresh) >= self.compact_after:
            self.films.settle(self._current(), [""])

    def _current(self) -> DataFrame:
        manifest = self.films.manifest()
        fresh = latest_per_key(self.films.read_fresh(manifest), ["id"], ["pass"])
        return self.films.read_settled(manifest).join(fresh.select("id"), "id", "left_anti").unionByName(fresh)

    def documents(self) -> DataFrame:
        return self._current().drop("terms", "pass")

    def postings(self) -> DataFrame:
        """(field, term, id, tf, field_len) of the current documents, as ``build_text_index`` gives them."""
        return self._current().select("id", F.inline("terms")).select("field", "term", "id", "tf", "field_len")
