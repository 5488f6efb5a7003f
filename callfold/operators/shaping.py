"""Sorting, limits, previews, numbering and stacking."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callfold.session import ensure_checkpoint_dir


def sort_rows(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Global sort (range-partitioned by Spark)."""
    return df.orderBy(*order)


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """At most `n` rows; with an order, the first `n` in it (a per-partition top-n, then a merge)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def _desc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_last()


def _asc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def preview_ends(df: DataFrame, order_by: Sequence[str], n: int = 50, total: int | None = None) -> DataFrame:
    """Total row count with the first and the last `n` rows in the given order.

    Each end is a top-n (constant memory per task); only these at most ``2n``
    rows are numbered. Output columns: ``part`` ('first' / 'last'), ``pos``
    (1-based, counted from the start of each part), ``total_records``, then the
    input columns. Below ``2n`` rows the parts overlap. Pass `total` if the row count is known.
    """
    total = df.count() if total is None else total
    asc = [_asc(c) for c in order_by]
    desc = [_desc(c) for c in order_by]
    head = df.orderBy(*asc).limit(n)
    tail = df.orderBy(*desc).limit(n)
    by_order = Window.orderBy(*asc)
    parts = [
        head.select(F.lit("first").alias("part"), F.row_number().over(by_order).alias("pos"), *df.columns),
        tail.select(F.lit("last").alias("part"), F.row_number().over(by_order).alias("pos"), *df.columns),
    ]
    out = parts[0].unionByName(parts[1])
    return out.select("part", F.col("pos").cast("int"), F.lit(total).cast("bigint").alias("total_records"), *df.columns)


def union_padded(*dfs: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates and filling missing columns with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def number_in_order(df: DataFrame, order_col: str, pos_col: str = "pos") -> DataFrame:
    """Number rows 1, 2, ... in ascending order of `order_col`, without funnelling them into one task.

    The rows are range-partitioned, and each keeps the number of its partition in a checkpoint. One
    count per partition gives every partition its first position; within it, rows are numbered in order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = F.col(order_col).asc_nulls_first()
    placed = df.repartitionByRange(order).withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))  # one row per partition
    starts = counts.select("__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"))
    within = F.row_number().over(Window.partitionBy("__part").orderBy(order))
    numbered = placed.withColumn("__row", within).join(starts, "__part")
    return numbered.select((F.col("__start") + F.col("__row")).cast("int").alias(pos_col), *df.columns)
