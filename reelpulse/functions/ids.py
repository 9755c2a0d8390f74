"""Identifier checks and name-based UUIDs as column expressions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX = "[0-9a-fA-F]"
# Canonical 8-4-4-4-12 form, any case.
UUID_PATTERN = f"^{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}$"


def is_uuid(col: Column) -> Column:
    """True for canonical UUID text in any case; false for NULL."""
    return F.coalesce(col.rlike(UUID_PATTERN), F.lit(False))


def is_loose_uuid(col: Column) -> Column:
    """True for 32 hex digits, any case, with dashes anywhere or none."""
    return F.coalesce(F.regexp_replace(col, "-", "").rlike(f"^{_HEX}{{32}}$"), F.lit(False))


def uuid5(namespace: uuid.UUID, name: Column) -> Column:
    """RFC 4122 version-5 UUID of ``name`` (UTF-8) in ``namespace``, lower-case canonical text."""
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace.hex)), F.encode(name, "UTF-8")))
    # version nibble (hex digit 13) becomes 5; variant nibble (hex digit 17) becomes 10xx
    variant = F.lower(F.conv(
        (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8).cast("string"),
        10, 16))
    h = F.concat(F.substring(digest, 1, 12), F.lit("5"), F.substring(digest, 14, 3), variant,
                 F.substring(digest, 18, 15))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def url_uuid5(name: Column) -> Column:
    return uuid5(uuid.NAMESPACE_URL, name)
