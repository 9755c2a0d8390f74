"""Quality rules: repetition inside a document and lines that a host repeats across documents.

A line that many documents of one host share is boilerplate: menus, notices,
footers. It is removed, and a document of which little remains is rejected.
Copies of one text also share their lines, so each group of copies counts as one
document; what a host repeats says nothing about which documents are copies.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.columns import SPACES, let, line_hash, total, words
from reelpulse.llm.copies import copies_named, firsts, own_text
from reelpulse.operators.joins import broadcast_if_small
from reelpulse.sources.store import materialize

# A line in at least so many different documents of a host is removed.
LINE_DOCUMENTS = 100
# Share of a document's words that must remain after that.
LEAST_LEFT = 0.3
# Fewest words of a document, and the largest percentage of them in repeated windows of WINDOW words, a power of two.
LEAST_WORDS = 20
MOST_REPEATED = 30
WINDOW = 8


def window_hashes(words: Column) -> Column:
    """Hash of each run of WINDOW words, built from the hashes of its two halves, of theirs, and so on."""
    hashes, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < WINDOW:
        hashes = let(hashes, partial(_joined, width))
        width *= 2
    return hashes


def _joined(width: int, halves: Column) -> Column:
    n = F.size(halves) - width
    return F.zip_with(F.slice(halves, 1, n), F.slice(halves, width + 1, n), lambda a, b: F.xxhash64(a, b))


def covered_words(hashes: Column) -> Column:
    """Words inside the windows whose hash occurs at least twice; ``hashes`` has one for each starting word."""
    by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))

    def repeated(s: Column) -> Column:
        return F.filter(s, lambda x, j: x["hash"].eqNullSafe(F.get(s, j - 1)["hash"]) | x["hash"].eqNullSafe(F.get(s, j + 1)["hash"]))

    starts = F.sort_array(F.transform(let(by_hash, repeated), lambda x: x["start"]))
    return let(starts, lambda q: total(F.transform(q, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(q, j + 1) - p, F.lit(WINDOW))).cast("long"))))


def text_measures(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    symbols = F.when(text.rlike("[#*$%&|<>]"), F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")))

    def repeated_words(w: Column) -> Column:
        found = let(window_hashes(w), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered_words(h)))
        return F.coalesce(F.when(F.size(w) > WINDOW, found), F.lit(0))

    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.coalesce(symbols, F.lit(0)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words")))


def frequent_lines(docs: DataFrame, least_documents: int) -> DataFrame:
    """of_host and of_line (hash) of every line in at least ``least_documents`` documents of a host."""
    hashes = F.array_distinct(F.array_compact(F.transform(F.split("text", "\n"), line_hash)))
    lines = docs.select(F.col("source").alias("of_host"), F.explode(hashes).alias("of_line"))
    return lines.groupBy("of_host", "of_line").count().where(F.col("count") >= least_documents).drop("count")


def document_names(docs: DataFrame, held: DataFrame) -> DataFrame:
    """of_doc, of_text and name of the documents in ``held``; copies on one host share a name.

    ``held`` has of_doc, of_text (hash), of_host and ``frequent``, the sorted hashes
    of the document's frequent lines. Only the text outside them is compared. A
    document without other text is named by its frequent lines.
    """
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.xxhash64("text") == F.col("of_text"))
    joined = docs.select("doc_id", "text").join(broadcast_if_small(held), same)
    known = joined.select("of_doc", "of_text", F.col("of_host").alias("of_group"), F.xxhash64("frequent").alias("lines"), firsts(own_text(F.col("text"), F.col("frequent"))).alias("firsts"))
    return copies_named(known).withColumnRenamed("of_group", "of_host")


def boilerplate(docs: DataFrame, least_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """doc_id, text_hash, position and number of words of each line that its host repeats in ``least_documents`` different documents."""
    known = broadcast_if_small(frequent_lines(docs, least_documents), pin=True)
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("source").alias("host"), F.posexplode(F.split("text", "\n")).alias("position", "raw"))
    found = lines.withColumn("line", line_hash(F.col("raw"))).join(known, F.col("host").eqNullSafe(F.col("of_host")) & (F.col("line") == F.col("of_line")))
    found = materialize(found.select("doc_id", "text_hash", "host", "line", "position", F.size(words(F.col("raw"))).alias("n")))

    held = found.groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"), F.col("host").alias("of_host")).agg(
        F.sort_array(F.collect_set("line")).alias("frequent"))
    held = materialize(held)
    named = document_names(docs, held)
    of_lines = held.select("of_doc", "of_text", F.col("of_host").alias("host"), F.explode("frequent").alias("line")).join(
        named.withColumnsRenamed({"of_doc": "doc", "of_text": "hash", "of_host": "its_host"}),
        F.col("of_doc").eqNullSafe(F.col("doc")) & (F.col("of_text") == F.col("hash")) & F.col("host").eqNullSafe(F.col("its_host")))
    different = of_lines.select("host", "line", "name").distinct().groupBy("host", "line").count().where(F.col("count") >= least_documents)
    different = different.select(F.col("host").alias("of_host"), F.col("line").alias("of_line"))
    same = F.col("host").eqNullSafe(F.col("of_host")) & (F.col("line") == F.col("of_line"))
    return found.join(broadcast_if_small(different, pin=True), same, "left_semi").select("doc_id", "text_hash", "position", "n")


def removed_lines(docs: DataFrame, least_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """Per document with boilerplate: doc_id, text_hash, the removed lines' positions and their number of words."""
    once = boilerplate(docs, least_documents).groupBy("doc_id", "text_hash", "position").agg(F.max("n").alias("n"))
    return once.groupBy("doc_id", "text_hash").agg(F.collect_list("position").alias("removed"), F.sum("n").alias("removed_words"))


def apply_rules(docs: DataFrame, least_documents: int = LINE_DOCUMENTS, least_left: float = LEAST_LEFT) -> DataFrame:
    """``docs`` with its measures, the cleaned text and a verdict, one row per row.

    Adds the fields of ``text_measures``, and
    - removed_words: words in lines that the host repeats in ``least_documents`` different documents or more
    - cleaned: the text without those lines
    - base_failed: under 20 words, or over 30 % of them in repeated 8-word windows
    - kept: not base_failed, and at least the share ``least_left`` of the words remains

    ``docs`` has doc_id, text and source (the host; null is one more host);
    columns with the names of added ones are replaced. A null text has no words
    and fails. Repeated rows get equal results. An empty table gives no rows.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "removed_words", "cleaned", "base_failed", "kept"]
    docs = docs.drop(*added)
    removed = removed_lines(docs, least_documents).withColumnsRenamed({"doc_id": "of_doc", "text_hash": "of_text"})
    measured = docs.select(F.struct("*").alias("row"), "doc_id", "text", text_measures(F.col("text")).alias("measures"), F.xxhash64("text").alias("text_hash"))
    joined = measured.join(removed, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text")), "left")
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("removed", i)), "\n")
    m = F.col("measures")
    failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED * m["n_words"])
    gone = F.coalesce("removed_words", F.lit(0))
    judged = joined.select(
        "row", "measures", gone.alias("removed_words"), F.when(gone > 0, rest).otherwise(F.col("text")).alias("cleaned"),
        failed.alias("base_failed"), (~failed & (m["n_words"] - gone >= least_left * m["n_words"])).alias("kept"))
    return judged.select("row.*", "measures.*", "removed_words", "cleaned", "base_failed", "kept")
