"""Relational building blocks that Spark has no single call for.

Each operator keeps the work distributed and skew-safe: "first row per key" is
an aggregate (partial aggregation absorbs a hot key) rather than a window, ranks
and exact samples run over bounded histograms, and dense ids are numbered
inside range partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def nulls_last(col: Column | str) -> list[Column]:
    """Sort keys that order ``col`` ascending with nulls after every value."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), c]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under the ascending sort keys ``order``.

    Implemented as ``min(struct(order..., row))`` per key: a hash aggregate
    with map-side partial aggregation, so a key holding a large share of the
    rows never lands whole in one task. Remaining ties fall to the smallest
    row, which keeps the result deterministic.
    """
    values = [c for c in df.columns if c not in keys]
    ordered = F.struct(
        F.struct(*[o.alias(f"o{i}") for i, o in enumerate(_cols(order))]).alias("k"),
        F.struct(*[F.col(c) for c in values]).alias("v"),
    )
    picked = df.groupBy(*keys).agg(F.min(ordered).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.v.{c}").alias(c) for c in values])


def average_rank(df: DataFrame, value_col: str, rank_col: str = "rank") -> DataFrame:
    """Ascending rank of ``value_col`` where ties share the mean of their positions.

    The rank is computed on the histogram of distinct values (at most
    sqrt(2N) distinct counts for N counted events, far fewer in practice), so
    no window ever spans the rows themselves. Values 10, 20, 20, 40 rank
    1, 2.5, 2.5, 4.
    """
    hist = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        value_col,
        (
            F.coalesce(F.sum("_n").over(running), F.lit(0)).cast("double")
            + (F.col("_n").cast("double") + 1.0) / 2.0
        ).alias(rank_col),
    )
    return df.join(ranks, on=value_col, how="left")


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each key by ``order`` (a complete tie-break).

    Spark plans ``row_number() <= k`` as a ``WindowGroupLimit``, which keeps
    only k rows per key before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def dense_index(df: DataFrame, col: str, index_col: str, num_ranges: int | None = None) -> DataFrame:
    """Zero-based, gap-free ids of the distinct values of ``col`` in sorted order.

    Distinct values are range-partitioned and the partition is checkpointed so
    both the per-range counts and the numbering read the same ranges; ids are
    the preceding ranges' sizes plus the position inside the range. The tiny
    table of range offsets (one row per range) is broadcast.
    """
    spark = df.sparkSession
    from finrec.sources.storage import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    n = num_ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.select(col)
        .distinct()
        .repartitionByRange(n, col)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    position = Window.partitionBy("_range").orderBy(col)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .select(col, (F.col("_offset") + F.row_number().over(position) - 1).cast("long").alias(index_col))
    )


def seeded_key(seed: int | str, *cols: str) -> Column:
    """A repeatable pseudo-random 64-bit key of a row for a given seed."""
    return F.xxhash64(F.lit(str(seed)), *[F.col(c) for c in cols])


def mark_smallest(
    df: DataFrame,
    group_cols: Sequence[str],
    quota_col: str,
    key_col: str,
    tie_col: str,
    flag_col: str,
    bucket_bits: int = 16,
) -> DataFrame:
    """Flag, per group, exactly ``quota`` rows with the smallest ``(key, tie)``.

    Exact and skew-safe. A histogram of (group, bucket of the key) finds the
    bucket in which a group reaches its quota, and only that bucket's rows are
    ranked, to find the last ``(key, tie)`` that is taken. These cuts, one row
    per group, then mark all rows in a single filter. The rows are written to
    the checkpoint folder first, so their sources are read once. Rows of a
    group that are equal in both columns are taken or left together; groups
    must be few, as their cuts are broadcast. Rows without a group are not flagged.
    """
    from finrec.sources.storage import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    # An arithmetic shift keeps the buckets in the signed order of the key.
    bucketed = df.withColumn("_bucket", F.shiftright(F.col(key_col), 64 - bucket_bits))
    hist = bucketed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.first(quota_col).alias("_quota"))
    running = Window.partitionBy(*group_cols).orderBy("_bucket")
    edge = (
        hist.withColumn("_need", F.col("_quota") - F.sum("_n").over(running) + F.col("_n"))
        .where("_need > 0 and _need <= _n")
        .select(*group_cols, "_bucket", "_need")
    )
    by_key = Window.partitionBy(*group_cols).orderBy(key_col, tie_col)
    cuts = (
        bucketed.join(F.broadcast(edge), [*group_cols, "_bucket"])
        .withColumn("_place", F.row_number().over(by_key))
        .where("_place = _need")
        .select(*group_cols, F.struct(F.col(key_col).alias("k"), F.col(tie_col).alias("t")).alias("_cut"))
    )
    totals = hist.groupBy(*group_cols).agg((F.sum("_n") < F.first("_quota")).alias("_all"))
    bounds = totals.join(cuts, list(group_cols), "left")
    taken = F.col("_all") | F.coalesce(F.struct(F.col(key_col).alias("k"), F.col(tie_col).alias("t")) <= F.col("_cut"), F.lit(False))
    flag = F.coalesce(taken, F.lit(False)).alias(flag_col)
    return df.join(F.broadcast(bounds), list(group_cols), "left").select(*df.columns, flag)


def minmax_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each column in one pass (column statistics only)."""
    row = df.agg(
        *[F.min(F.col(c).cast("double")).alias(f"min_{i}") for i, c in enumerate(cols)],
        *[F.max(F.col(c).cast("double")).alias(f"max_{i}") for i, c in enumerate(cols)],
    ).first()
    return {c: (row[f"min_{i}"], row[f"max_{i}"]) for i, c in enumerate(cols)}


def minmax_scale_with(
    df: DataFrame, cols: Sequence[str], stats: dict[str, tuple[float | None, float | None]]
) -> DataFrame:
    """Rescale columns to [0, 1] with given statistics; a constant column becomes 0."""
    scaled = {}
    for c in cols:
        lo, hi = stats[c]
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            scaled[c] = F.when(x.isNotNull(), F.lit(0.0)).cast("double")
        else:
            scaled[c] = ((x - F.lit(lo)) / F.lit(hi - lo)).cast("double")
    return df.withColumns(scaled)


def minmax_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(x - min) / (max - min)`` over all rows for each column; constant gives 0."""
    return minmax_scale_with(df, cols, minmax_stats(df, cols))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after checking the side has at most ``max_rows`` rows.

    A lookup that outgrows the bound joins by shuffle instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
