"""Query-string helpers for request URIs."""

from __future__ import annotations

from urllib.parse import unquote_plus

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def query_string(uri: Column) -> Column:
    """Text after the first '?', or '' when there is none."""
    return F.coalesce(F.regexp_extract(uri, r"\?(.*)$", 1), F.lit(""))


def raw_param(query: Column, name: str) -> Column:
    """The still-encoded value of the first ``name=`` parameter; NULL when absent.

    A bare ``name`` without '=' counts as present and empty.
    """
    pattern = rf"(?:^|&){name}(?:=([^&]*))?(?:&|$)"
    return F.when(query.rlike(pattern), F.regexp_extract(query, pattern, 1))


@pandas_udf(T.StringType())
def _form_decode(values: pd.Series) -> pd.Series:
    """Form-style percent-decoding: '+' is a space, bad escapes stay as written, bad UTF-8 is replaced."""
    return values.map(lambda v: None if v is None else unquote_plus(v, errors="replace"))


# Non-deterministic only to keep Catalyst from copying the call into pushed-down filters.
form_decode = _form_decode.asNondeterministic()


def decode_columns(df: DataFrame, raw: dict[str, str]) -> DataFrame:
    """Add form-decoded copies of columns (output name -> raw column).

    Spark's decoder agrees with form decoding on well-formed values and gives
    NULL on a malformed escape; only rows with such a value go through the
    Python decoder, which keeps a malformed escape as written.
    """
    ok = F.lit(True)
    for src in raw.values():
        ok = ok & (F.col(src).isNull() | F.try_url_decode(F.col(src)).isNotNull())
    marked = df.withColumn("_well_formed", ok)
    fast = marked.filter(F.col("_well_formed")).select(
        "*", *[F.try_url_decode(F.col(src)).alias(out) for out, src in raw.items()])
    slow = marked.filter(~F.col("_well_formed")).select(
        "*", *[form_decode(F.col(src)).alias(out) for out, src in raw.items()])
    return fast.unionByName(slow).drop("_well_formed")
