"""One function per corpus query, taking (spark, folder) and returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import decontamination, language, language_model, licenses, near_duplicates, packing, private, quality, repeated_text, token_rows, toxicity, whitening
from reelpulse.sources.tables import Tables


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether the quality rules keep it."""
    judged = quality.apply_rules(Tables(spark, folder).documents)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words")


def packed_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of a token-id matrix, with segment ends and positions."""
    return token_rows.token_rows(Tables(spark, folder).documents)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(Tables(spark, folder).documents)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of identifiers, a checksum of their places, and all spans."""
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = private.sanitize(Tables(spark, folder).documents)
    return found.select("doc_id", *map(count, private.PATTERNS), F.sha2(text(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"), text("spans").alias("spans"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents state, with the share of the notice or text found."""
    return licenses.scan_licenses(Tables(spark, folder).documents)


def held_out(parts: int, part: int) -> Column:
    """Whether a document's id puts it in the part that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    tables = Tables(spark, folder)
    # Labels grow with the documents, so they are never broadcast.
    labels = tables.labels.select("doc_id", "toxic").hint("merge")
    labelled = tables.documents.select("doc_id", "text").join(labels, "doc_id").where(~held_out(5, 0))
    found = toxicity.score(tables.documents, toxicity.learn(labelled))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the text and language of two thirds of them."""
    documents = Tables(spark, folder).documents
    found = language.identify(documents, language.learn(documents.where(~held_out(3, 1))))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    tables = Tables(spark, folder)
    found = decontamination.find_benchmark(tables.documents, tables.benchmark)
    hit = F.size("hits").cast("long")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by four-word shingles, and the one of each that stays."""
    return near_duplicates.near_duplicates(Tables(spark, folder).documents, shingle=4)


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 400 bytes that occur elsewhere too."""
    found = repeated_text.remove_repeated_text(Tables(spark, folder).documents)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in its four strongest whitened components, with their shares of the variance."""
    found = whitening.whiten(Tables(spark, folder).embeddings)
    each = found.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation", "whitened", F.col("explained")[F.col("at")].alias("explained"), "identity_error")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model of nine tenths of them, and under plain word frequencies."""
    documents = Tables(spark, folder).documents
    found = language_model.score(documents, language_model.learn(documents.where(~held_out(10, 0))))
    return found.select("doc_id", held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
