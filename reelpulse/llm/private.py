"""Personal data: direct identifiers by pattern, and terms that give a person away.

An address, card, phone or network number identifies by itself. A term that
occurs almost only in documents that also hold one such number reveals it too.
How much it reveals is measured over the corpus: the pointwise mutual
information of term and identifier, as a share of the identifier's own
information. At a share of 1 the term occurs with the identifier only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.columns import let, line_hash, words
from reelpulse.llm.copies import copies_named, firsts, own_text
from reelpulse.operators.joins import broadcast_if_small
from reelpulse.sources.store import materialize

# A term is replaced by a general word from the first share on, and removed from the second.
GENERALISED, REMOVED = 0.8, 0.95
# Different documents that must hold a term and an identifier together; fewer say nothing.
LEAST_TOGETHER = 5
# With a smaller share of words outside the lines that an identifier's documents share, a document is a version of those lines.
LEAST_OWN = 0.1

SPAN = "array<struct<start:int,end:int,value:string>>"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
LOCAL = "[A-Za-z0-9._%+-]"
# By kind: the pattern, and what a text holds if it can match. A match begins where a run of its first characters does, or where the last match ended.
PATTERNS = {
    "email": (rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){15}"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}
TERM = r"[\p{L}\p{N}]"


def found(text: Column, pattern: Column) -> Column:
    """Start, end and value of each match, in code points."""

    def placed(gaps: Column, values: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

        def add(done: Column, x: Column) -> Column:
            begin = done["at"] + F.length(x["gap"])
            end = begin + F.length(x["value"])
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value")))).alias("spans"))

        pairs = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
        return F.aggregate(pairs, start, add, lambda done: done["spans"])

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda v: F.when(F.size(v) > 0, let(F.split(text, pattern, -1), lambda g: placed(g, v))).otherwise(
        F.array().cast(SPAN)))


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def identifiers(text: Column) -> Column:
    """Struct of the spans of each kind of direct identifier; none in a null text."""
    none = F.array().cast(SPAN)

    def of(kind: str) -> Column:
        pattern, hint = PATTERNS[kind]
        spans = F.filter(found(text, F.lit(pattern)), lambda s: is_valid(kind, s["value"]))
        possible = F.contains(text, F.lit("@")) if kind == "email" else text.rlike(hint)
        return F.coalesce(F.when(possible, spans), none).alias(kind)

    return F.struct(*map(of, PATTERNS))


def terms(text: Column) -> Column:
    """The distinct words of three letters or more, without regard to case."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 2))


def tagged(spans: Column) -> Column:
    """All spans of the struct as one array of kind and value, in the kinds' order."""
    return F.flatten(F.array(*[F.transform(spans[k], lambda s: F.struct(F.lit(k).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
                               for k in PATTERNS]))


def revealing_terms(docs: DataFrame, least_together: int = LEAST_TOGETHER, threshold: float = GENERALISED) -> DataFrame:
    """of_doc, of_text (hash) and the array ``revealing`` of (term, share), for documents with terms that reveal an identifier.

    Versions of one document repeat its identifiers with all its terms, so each
    group of copies counts as one document. Lines that an identifier's documents
    share, such as a signature, do not make them copies.
    """
    key = [F.col("doc_id").alias("of_doc"), F.xxhash64("text").alias("of_text")]
    values = F.array_distinct(F.transform(tagged(F.col("spans")), lambda s: F.concat(s["kind"], F.lit(":"), F.lower(s["value"]))))
    held = docs.select(*key, "text", identifiers(F.col("text")).alias("spans")).select("of_doc", "of_text", "text", values.alias("values"))
    held = materialize(held.where(F.size("values") > 0).dropDuplicates(["of_doc", "of_text"]))

    frequent = held.select(F.explode("values").alias("identifier")).groupBy("identifier").agg(F.count("*").alias("with_identifier")).where(F.col("with_identifier") >= least_together)
    frequent = broadcast_if_small(frequent, pin=True)
    each = held.select("of_doc", "of_text", "text", F.explode("values").alias("identifier")).join(frequent, "identifier")
    lines = each.select("of_doc", "of_text", "identifier", F.explode(F.array_distinct(F.array_compact(F.transform(F.split("text", "\n"), line_hash)))).alias("line"))
    common = lines.groupBy("identifier", "line").count().where(F.col("count") >= least_together).drop("count")
    of_doc = lines.join(broadcast_if_small(common, pin=True), ["identifier", "line"]).groupBy("of_doc", "of_text", "identifier").agg(F.sort_array(F.collect_set("line")).alias("shared"))
    of_doc = of_doc.withColumnsRenamed({"of_doc": "doc", "of_text": "hash", "identifier": "of_identifier"})
    same = F.col("of_doc").eqNullSafe(F.col("doc")) & (F.col("of_text") == F.col("hash")) & (F.col("identifier") == F.col("of_identifier"))
    own = let(own_text(F.col("text"), F.col("shared")), lambda t: F.when(F.size(words(t)) >= LEAST_OWN * F.size(words(F.col("text"))), t).otherwise(F.lit("")))
    named = materialize(copies_named(each.join(broadcast_if_small(of_doc, pin=True), same, "left").select(
        "of_doc", "of_text", F.col("identifier").alias("of_group"), F.xxhash64("shared").alias("lines"), firsts(own).alias("firsts"))))

    # Only identifiers in enough different documents can be revealed.
    different = named.select("of_group", "name").distinct().groupBy("of_group").count().where(F.col("count") >= least_together).select("of_group")
    chosen = named.join(broadcast_if_small(different), "of_group").withColumnsRenamed({"of_doc": "doc", "of_text": "hash", "of_group": "of_identifier"})
    together = each.join(broadcast_if_small(chosen, pin=True), same).select("identifier", "with_identifier", "name", F.explode(terms(F.col("text"))).alias("term"))
    together = together.groupBy("identifier", "with_identifier", "term", "name").agg(F.count("*").alias("n")).groupBy("identifier", "with_identifier", "term").agg(
        F.sum("n").alias("both"), F.count("*").alias("different"))
    together = materialize(together.where(F.col("different") >= least_together).drop("different"))

    # A term's documents are counted over the whole corpus, for the terms that can matter.
    wanted = broadcast_if_small(together.select("term").distinct())
    # Common words are in most documents, so their holders are only counted, not kept; of repeated rows, each counts in part.
    holders = docs.select(*key, F.explode(terms(F.col("text"))).alias("term"))
    repeated = docs.select(*key).groupBy(F.col("of_doc").alias("doc"), F.col("of_text").alias("hash")).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
    same = F.col("of_doc").eqNullSafe(F.col("doc")) & (F.col("of_text") == F.col("hash"))
    counted = holders.join(wanted, "term").join(broadcast_if_small(repeated, pin=True), same, "left")
    counted = counted.groupBy("term").agg(F.round(F.sum(1 / F.coalesce("rows", F.lit(1)))).alias("with_term"))
    corpus = docs.count()
    share = 1 + F.ln(F.col("both") / F.col("with_term")) / F.ln(F.lit(corpus) / F.col("with_identifier"))
    revealing = (together.join(counted, "term")
                 .where(F.col("with_identifier") < corpus).groupBy("term").agg(F.max(share).alias("share")).where(F.col("share") >= threshold))
    return holders.join(broadcast_if_small(revealing, pin=True), "term").groupBy("of_doc", "of_text").agg(F.sort_array(F.collect_set(F.struct("term", "share"))).alias("revealing"))


def replaced(text: Column, spans: Column) -> Column:
    """``text`` with each span's ``put`` in its place; of overlapping spans, the first."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, s: Column) -> Column:
        part = F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), s["put"])
        return F.when(s["start"] >= done["at"], F.struct(s["end"].alias("at"), F.concat(done["parts"], F.array(part)).alias("parts"))).otherwise(
            F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["parts"].alias("parts")))

    whole = F.aggregate(F.sort_array(spans), start, add)
    return let(whole, lambda w: F.concat(F.array_join(w["parts"], ""), F.substring(text, w["at"] + 1, F.length(text))))


def sanitize(docs: DataFrame, least_together: int = LEAST_TOGETHER, generalised: float = GENERALISED, removed: float = REMOVED) -> DataFrame:
    """``docs`` with the columns ``spans`` and ``sanitized``, one row per row.

    - spans: (kind, start, end, value) of all personal data, in code points; kinds are email, ip, card, phone and, for revealing terms, term
    - sanitized: the text with ``<email>`` and the like for identifiers, ``<term>`` for terms that
      disclose at least the share ``generalised`` of an identifier, and nothing for those from ``removed`` on

    ``docs`` has doc_id and text; columns named like the added ones are replaced.
    A null text has no spans and stays null. Repeated rows count as one document
    and get equal results. An empty table gives no rows.
    """
    docs = docs.drop("spans", "sanitized")
    revealing = broadcast_if_small(revealing_terms(docs, least_together, generalised), pin=True)
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.xxhash64("text") == F.col("of_text"))
    known = docs.select(F.struct("*").alias("row"), "doc_id", "text", identifiers(F.col("text")).alias("spans"))
    joined = known.join(revealing, same, "left").withColumn("spans", tagged(F.col("spans")))
    pattern = F.concat(F.lit(f"(?iu)(?<!{TERM})(?:"), F.array_join("revealing.term", "|"), F.lit(f")(?!{TERM})"))
    share = lambda value: F.element_at(F.filter("revealing", lambda r: r["term"] == F.lower(value)), 1)["share"]
    free = lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    term_spans = F.transform(F.filter(found(F.col("text"), pattern), free), lambda s: F.struct(
        F.lit("term").alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    spans = joined.withColumn("spans", F.when(F.col("revealing").isNull(), F.col("spans")).otherwise(F.concat("spans", term_spans)))
    put = lambda s: F.when((s["kind"] == "term") & (F.coalesce(share(s["value"]), F.lit(0.0)) >= removed), F.lit("")).otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">")))
    places = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), put(s).alias("put")))
    return spans.select("row", "spans", F.when(F.size("spans") > 0, replaced(F.col("text"), places)).otherwise(F.col("text")).alias("sanitized")).select("row.*", "spans", "sanitized")
