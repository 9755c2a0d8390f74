"""Column helpers for work on texts inside Spark's own expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"


def order_masks(n: int) -> list[int]:
    """``n`` values as 64-bit integers; flipping their bits in all hashes gives ``n`` orders in which different hashes come first."""
    return [(k * 0x9E3779B97F4A7C15 + 2**63) % 2**64 - 2**63 for k in range(n)]


def first_by_order(hashes: Column, orders: int = 12) -> Column:
    """The first hash in each of several orders: versions of a document agree in most of them."""
    return let(hashes, lambda x: F.array(*[F.array_min(F.transform(x, partial(_flipped, m))) for m in order_masks(orders)]))


def _flipped(mask: int, value: Column) -> Column:
    return value.bitwiseXOR(F.lit(mask))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    return let(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES)), lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, "[ \t-\r]+")))


def word_runs(text: Column) -> Column:
    """Hash of each word with the two after it, as far as there are any, without regard to case."""
    return let(words(F.lower(text)), lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case and outer spaces; null for a line without a word."""
    return let(F.lower(F.btrim(line, F.lit(SPACES))), lambda t: F.when(t != "", F.xxhash64(t)))


def total(values: Column) -> Column:
    """Sum of an array of long values, 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)
