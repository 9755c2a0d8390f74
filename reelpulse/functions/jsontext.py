"""JSON text checks on string columns, built on Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Variant of ``text``; NULL when it is not valid JSON."""
    return F.try_parse_json(text)


def json_kind(v: Column) -> Column:
    """Upper-case JSON type name of a variant: OBJECT, ARRAY, STRING, BIGINT, DECIMAL, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_object(v: Column) -> Column:
    return F.coalesce(json_kind(v) == "OBJECT", F.lit(False))


def is_object_text(text: Column) -> Column:
    """True when the whole of ``text`` is a valid JSON object."""
    return is_object(parse(text))


def field(v: Column, name: str) -> Column:
    """The variant at key ``name`` (NULL when absent or not an object)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def field_kind(v: Column, name: str) -> Column:
    """JSON type of key ``name``; NULL when absent, VOID when JSON null."""
    return F.when(field(v, name).isNotNull(), json_kind(field(v, name)))


def string_field(v: Column, name: str) -> Column:
    """Value of a JSON string field, NULL when absent or of another type."""
    return F.when(field_kind(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def ascii_escaped_length(v: Column) -> Column:
    """Length of the compact, ASCII-escaped serialisation of a variant.

    ``to_json`` writes non-ASCII characters raw; an escaping serialiser writes a
    BMP character as ``\\uXXXX`` (5 more characters) and a supplementary one as
    a surrogate pair (11 more); DEL is escaped as well.
    """
    text = F.to_json(v)
    non_ascii = F.length(F.regexp_replace(text, r"[\x00-\x7E]", ""))
    astral = F.length(F.regexp_replace(text, r"[^\x{10000}-\x{10FFFF}]", ""))
    return F.length(text) + F.lit(5) * non_ascii + F.lit(6) * astral


def json_string(c: Column) -> Column:
    """``c`` as a JSON string literal (quoted and escaped)."""
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1)
