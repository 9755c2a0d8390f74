"""Which documents of a group are copies of each other, by the text outside the lines that the group shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.columns import first_by_order, line_hash, word_runs
from reelpulse.operators.joins import broadcast_if_small
from reelpulse.sources.store import materialize

# A document is compared by the first hash of its own text in so many orders. Documents that agree in all orders of a band are
# candidates; one that agrees with the band's least document in this share of all orders is a copy of it.
ORDERS, BAND, COPIED = 24, 3, 0.5


def own_text(text: Column, shared: Column) -> Column:
    """``text`` without the lines whose hashes are in ``shared``; a null ``shared`` has none."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.coalesce(F.array_contains(shared, line_hash(x)), F.lit(False))), "\n")


def firsts(text: Column) -> Column:
    """What ``copies_named`` compares of a text; nulls for one without words."""
    return first_by_order(word_runs(text), ORDERS)


def copies_named(docs: DataFrame) -> DataFrame:
    """of_doc, of_text, of_group and name of every document of every group; copies in one group share a name.

    ``docs`` has of_doc, of_text (hash), of_group, the ``firsts`` of its own text
    and ``lines``, a hash of its shared lines, which names a document without own text.
    """
    known = materialize(docs.select("of_doc", "of_text", "of_group", "firsts", F.when(F.col("firsts")[0].isNull(), F.col("lines")).otherwise(F.xxhash64("firsts")).alias("own")))
    short = F.transform("firsts", lambda x: F.shiftright(x, 33).cast("int")).alias("short")
    bands = F.array(*[F.xxhash64(F.slice("firsts", k + 1, BAND), F.lit(k)) for k in range(0, ORDERS, BAND)])
    each = known.where(F.col("firsts")[0].isNotNull()).dropDuplicates(["of_group", "own"]).select("of_group", "own", short, F.explode(bands).alias("band"))
    least = each.groupBy(F.col("of_group").alias("group"), F.col("band").alias("in_band")).agg(F.count("*").alias("n"), F.min(F.struct("own", "short")).alias("least")).where("n > 1").drop("n")
    agreeing = F.size(F.filter(F.zip_with("short", "least.short", lambda x, y: x == y), lambda same: same))
    copies = each.join(broadcast_if_small(least, pin=True), F.col("of_group").eqNullSafe(F.col("group")) & (F.col("band") == F.col("in_band"))).where(agreeing >= COPIED * ORDERS)
    named = copies.groupBy("group", F.col("own").alias("of_own")).agg(F.min("least.own").alias("name"))
    same = F.col("of_group").eqNullSafe(F.col("group")) & (F.col("own") == F.col("of_own"))
    return known.join(broadcast_if_small(named, pin=True), same, "left").select("of_doc", "of_text", "of_group", F.coalesce("name", "own").alias("name")).distinct()
