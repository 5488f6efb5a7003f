"""Aggregates of the contact-fact build.

Picks of "any value" or "the first record in an order" are ``min`` / ``max``
over values or records: the state per group stays constant,
Spark combines partial results on the map side before the shuffle, and the
choice no longer depends on row order, so a retried task gives the same answer.
Ordered lists collect one record per row and sort it once, so lists taken from
the same rows stay aligned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfold.functions.columns import col, empty_to_null


def dedup_rows(df: DataFrame) -> DataFrame:
    """Distinct rows (``SELECT DISTINCT`` / ``GROUP BY ALL`` with no aggregate)."""
    return df.distinct()


def representative_value(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One value per group and column: the least non-NULL one, NULL only if all are NULL."""
    return df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in cols])


def sorted_records(order: Sequence[Column], payload: Mapping[str, Column]) -> Column:
    """Aggregate: the group's records sorted by `order` (ascending, NULLs first), duplicates kept.

    The sort keys ride in front of the payload inside each record, so the whole
    list sorts in one pass; `payload_of` projects them away afterwards.
    """
    fields = [c.alias(f"__k{i}") for i, c in enumerate(order)]
    fields += [v.alias(k) for k, v in payload.items()]
    return F.sort_array(F.collect_list(F.struct(*fields)))


def first_record(order: Sequence[Column], payload: Mapping[str, Column]) -> Column:
    """Aggregate: the list of `sorted_records` cut to its first record; its size doesn't grow with the group."""
    fields = [c.alias(f"__k{i}") for i, c in enumerate(order)]
    fields += [v.alias(k) for k, v in payload.items()]
    return F.array(F.min(F.struct(*fields)))


def payload_of(records: Column, names: Sequence[str], casts: Mapping[str, str] | None = None) -> Column:
    """Project the sorted records of `sorted_records` onto some payload fields."""
    casts = casts or {}

    def rebuild(r: Column) -> Column:
        parts = []
        for n in names:
            v = r.getField(n)
            if n in casts:
                v = v.cast(casts[n])
            parts.append(v.alias(n))
        return F.struct(*parts)

    return F.transform(records, rebuild)


def field_of(records: Column, name: str) -> Column:
    """One field of every sorted record, as a list aligned with the others."""
    return F.transform(records, lambda r: r.getField(name))


def distinct_array(c: str | Column, default: str | None = None) -> Column:
    """Aggregate: sorted distinct non-NULL values (NULLs first replaced by `default`); NULL when none."""
    c = col(c)
    if default is not None:
        c = F.coalesce(c, F.lit(default))
    return empty_to_null(F.array_sort(F.collect_set(c)))


def latest_non_null(c: str | Column, ts: str | Column) -> Column:
    """Aggregate: the value of the latest row where it is not NULL.

    Ties on the time go to the greatest value; rows with a NULL time rank below
    any dated row.
    """
    c, ts = col(c), col(ts)
    return F.max(F.when(c.isNotNull(), F.struct(ts.alias("t"), c.alias("v")))).getField("v")


def first_by_order(order: Sequence[Column], cols: Mapping[str, Column]) -> Column:
    """Aggregate: the record of the first row in ascending order (NULLs first); NULL values kept."""
    fields = [c.alias(f"__k{i}") for i, c in enumerate(order)]
    fields += [v.alias(k) for k, v in cols.items()]
    return F.min(F.struct(*fields))


def first_date(ts: str | Column) -> Column:
    """Aggregate: the date of the earliest timestamp."""
    return F.to_date(F.min(col(ts)))


def count_rows(df: DataFrame, keys: Sequence[str] = (), name: str = "n") -> DataFrame:
    """Row count, global or per group."""
    if not keys:
        return df.agg(F.count(F.lit(1)).alias(name))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def weighted_total(weight: str | Column) -> Column:
    """Aggregate: the sum of a weight, a NULL weight counting as one."""
    return F.sum(F.coalesce(col(weight), F.lit(1)))


def tag_vocabulary(df: DataFrame, tags_col: str, name: str = "tag") -> DataFrame:
    """Distinct tags across all rows (unsorted; see `shaping.number_in_order` for ranks)."""
    return df.select(F.explode(F.col(tags_col)).alias(name)).distinct()
