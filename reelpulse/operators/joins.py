"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType

from reelpulse.sources.store import materialize

# Largest side shipped to every task, by the bytes of its values.
BROADCAST_BYTES = 64 * 2**20


def value_bytes(value: Column, kind: DataType) -> Column:
    """About how many bytes a value takes in memory."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 16
    if isinstance(kind, ArrayType):
        sizes = F.transform(value, lambda x: value_bytes(x, kind.elementType))
        return F.coalesce(F.aggregate(sizes, F.lit(16).cast("long"), lambda a, x: a + x), F.lit(0))
    if fields := getattr(kind, "fields", None):
        return sum((value_bytes(value[f.name], f.dataType) for f in fields), F.lit(8).cast("long"))
    return F.lit(8).cast("long")


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES, pin: bool = False) -> DataFrame:
    """``df`` marked for broadcast when its values are measured to take at most ``max_bytes``.

    Above the bound the frame is returned as is and Spark plans a shuffle
    join. The measurement is one extra job over ``df``; with ``pin`` the frame
    is checkpointed first, so that it is computed only once.
    """
    if pin:
        df = materialize(df)
    size = df.select(sum((value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(8).cast("long")).alias("n")).agg(F.sum("n")).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
