"""Ordered replay of keyed groups in one pass per partition.

Some operators are sequential within a key (a window that opens at a key's
first hit, a review's life cycle). They run as: hash-partition by the key,
sort within partitions by (key, order), then one ``mapInPandas`` pass per
partition that hands consecutive complete groups to a pandas function. A
group cut by an Arrow batch boundary is held back and completed with the
next batch, so only one partial group is ever buffered, and there is no
per-group Python call overhead as with ``applyInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_MISSING = "\u0000<null>"


def group_starts(pdf: pd.DataFrame, keys: Sequence[str]) -> pd.Series:
    """True on the first row of each run of equal keys (NULL equals NULL)."""
    start = pd.Series(False, index=pdf.index)
    for k in keys:
        col = pdf[k].astype(object).where(pdf[k].notna(), _MISSING)
        start |= col.ne(col.shift())
    if len(start):
        start.iloc[0] = True
    return start


def replay_sorted_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                         fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType,
                         partitions: int | None = None) -> DataFrame:
    """Apply ``fn`` to chunks of whole groups, rows sorted by (keys, order).

    ``fn`` receives a frame of one or more complete groups in key order and
    must return rows of ``schema``; it may rely on ``group_starts``.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prepared = df.repartition(n, *keys).sortWithinPartitions(*keys, *order)
    names = [f.name for f in schema.fields]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for pdf in batches:
            if pending is not None and len(pending):
                pdf = pd.concat([pending, pdf], ignore_index=True)
            if not len(pdf):
                continue
            starts = group_starts(pdf, keys)
            last_start = int(starts[starts].index[-1])
            complete, pending = pdf.iloc[:last_start], pdf.iloc[last_start:].reset_index(drop=True)
            if len(complete):
                yield fn(complete.reset_index(drop=True))[names]
        if pending is not None and len(pending):
            yield fn(pending)[names]

    return prepared.mapInPandas(scan, schema)
