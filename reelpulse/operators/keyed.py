"""Keyed-table building blocks: latest row per key, top-k per group, paging.

All of them keep the work distributed. "First/last row per key" is an
aggregation (``min_by``/``max_by`` over a struct), so Spark combines rows
map-side before the shuffle and a hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.sources.store import checkpoint_root


def range_slices(df: DataFrame, cols: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned on ``cols`` with their partition id in ``_part``, fixed on disk.

    Range bounds come from a sample taken per execution, so two reads of an
    unmaterialized plan may put a row in different partitions. The slices are
    therefore checkpointed once, which needs a checkpoint folder on a cluster.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *cols).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inner join on ``cols`` where NULL matches NULL; the right side's copies are dropped."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        eq = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = eq if cond is None else cond & eq
    return left.join(r, cond).drop(*[f"_r_{c}" for c in cols])


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], *,
                 latest: bool) -> DataFrame:
    """One row per ``keys``: the row with the greatest (``latest``) or least ``order``.

    ``order`` should make rows unique within a key; columns are kept as they are.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(list(keys))
    row = F.struct(*[F.col(c) for c in others])
    rank = F.struct(*_cols(order))
    pick = F.max_by(row, rank) if latest else F.min_by(row, rank)
    return (df.groupBy(*keys).agg(pick.alias("_row"))
              .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    return pick_per_key(df, keys, order, latest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    return pick_per_key(df, keys, order, latest=False)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    pos: str = "pos") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order), with position ``pos``.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a large group sends at most k rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w)).filter(F.col(pos) <= k)


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                  pos: str = "pos", total: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add a 1-based position per group in ``order`` and, optionally, the group's size.

    A group may be huge (one account can hold a third of all rows), so rows
    are range-partitioned on (group, order): a big group spans several
    partitions, each numbers its slice, and the sizes of the slices in
    earlier partitions (a table with one row per partition and group)
    shift the numbers.
    """
    keys = [F.col(g) for g in group]
    ranged = range_slices(df, [*keys, *order], partitions)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part", *group).orderBy(*order)))
    slices = local.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
    by_group = Window.partitionBy(*group).orderBy("_part")
    offsets = slices.select("_part", *group, (F.sum("_n").over(by_group) - F.col("_n")).alias("_offset"),
                            F.sum("_n").over(Window.partitionBy(*group)).alias("_size"))
    out = (join_null_safe(local, offsets, ["_part", *group])
           .withColumn(pos, (F.col("_offset") + F.col("_local")).cast("bigint")))
    if total:
        out = out.withColumn(total, F.col("_size").cast("bigint"))
    return out.drop("_part", "_local", "_offset", "_size")


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add the running sum of ``value`` per key in ``order`` (rows up to and including each row); NULL counts 0.

    Like ``number_within``, a key's rows may span several range partitions;
    each slice sums locally and adds the totals of the key's earlier slices.
    """
    staged = df.withColumn("_v", F.coalesce(value, F.lit(0)))
    ranged = range_slices(staged, [*[F.col(k) for k in keys], *[F.col(o) for o in order]], partitions)
    running = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum("_v").over(running))
    slices = local.groupBy("_part", *keys).agg(F.sum("_v").alias("_slice"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("_part", *keys, F.coalesce(F.sum("_slice").over(earlier), F.lit(0)).alias("_carry"))
    return (join_null_safe(local, carried, ["_part", *keys])
            .withColumn(out, F.col("_local") + F.col("_carry"))
            .drop("_v", "_part", "_local", "_carry"))


def running_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: dict[str, Column],
                 partitions: int | None = None) -> DataFrame:
    """For each output name in ``values``, the last non-NULL value of its column per key up to each row.

    A key's rows may span several range partitions; each slice carries in
    the last non-NULL value of the key's earlier slices.
    """
    staged = df
    for name, col in values.items():
        staged = staged.withColumn(f"_in_{name}", col)
    ranged = range_slices(staged, [*[F.col(k) for k in keys], *[F.col(o) for o in order]], partitions)
    running = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged
    for name in values:
        local = local.withColumn(f"_loc_{name}", F.last(f"_in_{name}", ignorenulls=True).over(running))
    rank = F.struct(*[F.col(o) for o in order])
    slices = local.groupBy("_part", *keys).agg(*[
        F.max_by(F.col(f"_in_{name}"), F.when(F.col(f"_in_{name}").isNotNull(), rank)).alias(f"_slice_{name}")
        for name in values])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("_part", *keys, *[F.last(f"_slice_{name}", ignorenulls=True).over(earlier)
                                              .alias(f"_carry_{name}") for name in values])
    out = join_null_safe(local, carried, ["_part", *keys])
    for name in values:
        out = out.withColumn(name, F.coalesce(f"_loc_{name}", f"_carry_{name}"))
    helpers = [f"{p}_{name}" for name in values for p in ("_in", "_loc", "_carry")]
    return out.drop("_part", *helpers)


def gap_segments(df: DataFrame, keys: Sequence[str], time_col: str, tie_col: str, gap_seconds: float,
                 out: str = "segment", partitions: int | None = None) -> DataFrame:
    """Label each row with the start time of its run: a run breaks where consecutive rows of a key
    (ordered by ``time_col``, then ``tie_col``) are at least ``gap_seconds`` apart.

    A key's rows may span several range partitions; the last time and last
    run start of each (partition, key) slice carry across partition edges.
    """
    t = F.col(time_col).cast("double")
    ranged = range_slices(df, [*[F.col(k) for k in keys], F.col(time_col), F.col(tie_col)], partitions)
    w = Window.partitionBy("_part", *keys).orderBy(time_col, tie_col)
    local = (ranged.withColumn("_prev", F.lag(t).over(w))
             .withColumn("_first", F.row_number().over(w) == 1))
    slices = local.groupBy("_part", *keys).agg(F.max(t).alias("_last_t"))
    by_key = Window.partitionBy(*keys).orderBy("_part")
    carried = slices.select("_part", *keys, F.lag("_last_t").over(by_key).alias("_carry_t"))
    marked = (join_null_safe(local, carried, ["_part", *keys])
              .withColumn("_prev", F.when(F.col("_first"), F.col("_carry_t")).otherwise(F.col("_prev")))
              .withColumn("_start", F.col("_prev").isNull() | (t - F.col("_prev") >= gap_seconds)))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("_local_start", F.max(F.when(F.col("_start"), t)).over(running))
    starts = marked.groupBy("_part", *keys).agg(F.max(F.when(F.col("_start"), t)).alias("_slice_start"))
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    carry_start = starts.select("_part", *keys, F.max("_slice_start").over(earlier).alias("_carry_start"))
    return (join_null_safe(marked, carry_start, ["_part", *keys])
            .withColumn(out, F.coalesce("_local_start", "_carry_start"))
            .drop("_part", "_prev", "_first", "_carry_t", "_start", "_local_start", "_carry_start"))


def check_page(page: int, size: int, max_size: int = 100) -> None:
    """Reject a page below 1 or a size outside 1..max_size."""
    if not isinstance(page, int) or page < 1:
        raise ValueError(f"page must be an integer >= 1, got {page!r}")
    if not isinstance(size, int) or not 1 <= size <= max_size:
        raise ValueError(f"size must be an integer in 1..{max_size}, got {size!r}")


def page_bounds(page: int, size: int) -> tuple[int, int]:
    """Inclusive 1-based positions of ``page``."""
    return (page - 1) * size + 1, page * size


def global_positions(df: DataFrame, order: Sequence[Column], pos: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in the total order ``order`` without a single-task sort.

    Rows are range-partitioned on ``order`` so partition i holds only keys
    before those of partition i+1; each partition numbers its own rows, and a
    running sum of the per-partition counts (one row per partition, a known
    bound) shifts them to global positions.
    """
    ranged = range_slices(df, list(order), partitions)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(pos, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))
