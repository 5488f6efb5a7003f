"""Row filters and projections.

Predicates are written on raw columns (ranges rather than ``year(col) = y``) so
Catalyst can push them into the Parquet scan. Negated tests keep SQL's
three-valued logic: a NULL in a tested column drops the row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfold.functions.columns import col, day_start


def project_replace(df: DataFrame, drop: Iterable[str] = (), add: Mapping[str, Column] | None = None) -> DataFrame:
    """All columns but `drop`, then the `add` columns appended last.

    Replacements are computed before their inputs are dropped, so a new column
    may be derived from a dropped one or reuse its name.
    """
    add = dict(add or {})
    dropped = set(drop) | set(add)
    keep = [F.col(c) for c in df.columns if c not in dropped]
    return df.select(*keep, *[v.alias(k) for k, v in add.items()])


def _column_type(df: DataFrame, name: str):
    return df.schema[name].dataType


def date_window(df: DataFrame, column: str, start: _dt.date | None, as_of: _dt.date | None = None) -> DataFrame:
    """Rows with ``start <= column < as_of`` (either bound optional), tested on the raw column."""
    dtype = _column_type(df, column)
    cond = None
    if start is not None:
        cond = F.col(column) >= day_start(start, dtype)
    if as_of is not None:
        upper = F.col(column) < day_start(as_of, dtype)
        cond = upper if cond is None else cond & upper
    return df if cond is None else df.where(cond)


def calendar_range(df: DataFrame, column: str, years: Sequence[int], month: int | None = None) -> Column:
    """Predicate for "in one of these years (and this month)" as half-open ranges."""
    dtype = _column_type(df, column)
    c = F.col(column)
    ranges: list[tuple[_dt.date, _dt.date]] = []
    if month is None:
        for y in sorted(set(years)):
            lo, hi = _dt.date(y, 1, 1), _dt.date(y + 1, 1, 1)
            if ranges and ranges[-1][1] == lo:
                ranges[-1] = (ranges[-1][0], hi)
            else:
                ranges.append((lo, hi))
    else:
        for y in sorted(set(years)):
            lo = _dt.date(y, month, 1)
            hi = _dt.date(y + 1, 1, 1) if month == 12 else _dt.date(y, month + 1, 1)
            ranges.append((lo, hi))
    cond = None
    for lo, hi in ranges:
        part = (c >= day_start(lo, dtype)) & (c < day_start(hi, dtype))
        cond = part if cond is None else cond | part
    return cond if cond is not None else F.lit(False)


def calendar_filter(df: DataFrame, column: str, years: Sequence[int], month: int | None = None) -> DataFrame:
    """Rows dated in the given years, optionally one month of them."""
    return df.where(calendar_range(df, column, years, month))


def value_filter(
    df: DataFrame,
    equals: Mapping[str, Any] | None = None,
    allow: Mapping[str, Sequence[Any]] | None = None,
    deny: Mapping[str, Sequence[Any]] | None = None,
    not_null: Iterable[str] = (),
    upper: Iterable[str] = (),
) -> DataFrame:
    """``=``, ``IN``, ``NOT IN`` and ``IS NOT NULL`` tests; columns in `upper` are compared upper-cased."""
    upper = set(upper)

    def side(name: str) -> Column:
        return F.upper(F.col(name)) if name in upper else F.col(name)

    conds: list[Column] = []
    for name, value in (equals or {}).items():
        conds.append(side(name) == F.lit(value))
    for name, values in (allow or {}).items():
        conds.append(side(name).isin(list(values)))
    for name, values in (deny or {}).items():
        conds.append(~side(name).isin(list(values)))
    for name in not_null:
        conds.append(F.col(name).isNotNull())
    for cond in conds:
        df = df.where(cond)
    return df


def exclude_regex(df: DataFrame, column: str | Column, pattern: str, upper: bool = False) -> DataFrame:
    """Drop rows with an unanchored regex match (and rows where the column is NULL)."""
    c = col(column)
    if upper:
        c = F.upper(c)
    return df.where(~c.rlike(pattern))


def exclude_like(df: DataFrame, column: str | Column, pattern: str) -> DataFrame:
    """Drop rows matching a case-sensitive LIKE pattern (``_`` is a one-character wildcard)."""
    return df.where(~col(column).like(pattern))


def rule_with_exception(df: DataFrame, selector: Column, general: Column, exception: Column) -> DataFrame:
    """Rows picked by `selector` must pass `exception`; all others must pass `general`."""
    return df.where(F.when(selector, exception).when(~selector, general))


def filter_any_tag(df: DataFrame, tags_col: str | Column, selected: Sequence[str]) -> DataFrame:
    """Rows with at least one selected tag; an empty selection keeps every row."""
    if not selected:
        return df
    wanted = F.array(*[F.lit(t) for t in selected])
    return df.where(F.arrays_overlap(col(tags_col), wanted))
