"""Column expressions used across the stages.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs Python at run time.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters with the Unicode White_Space property: tab to carriage return,
# next line, and every space separator (plain, no-break, en/em, ideographic, ...).
UNICODE_SPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_EDGE_SPACE = rf"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"

EPOCH_NTZ = "1970-01-01 00:00:00"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_safe_sum(*cols: str | Column) -> Column:
    """Sum of the values, a NULL counting as zero."""
    total = None
    for c in cols:
        term = F.coalesce(col(c), F.lit(0))
        total = term if total is None else total + term
    return total


def first_present(*cols: str | Column, default: Any = None) -> Column:
    """The first non-NULL value (an empty string counts as present), else the default."""
    parts = [col(c) for c in cols]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)


def classify(rules: Sequence[tuple[Column, Any]], default: Any) -> Column:
    """The value of the first rule whose condition holds, else the default."""
    expr = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    default = default if isinstance(default, Column) else F.lit(default)
    return default if expr is None else expr.otherwise(default)


def classify_like(c: str | Column, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """First LIKE pattern that matches gives the label; case-sensitive."""
    c = col(c)
    return classify([(c.like(pattern), label) for pattern, label in rules], default)


def trim_space(c: str | Column) -> Column:
    """Strip leading and trailing white space of any kind, Unicode spaces included."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def normalize_text(c: str | Column, trim: bool = True, upper: bool = False) -> Column:
    out = col(c)
    if trim:
        out = trim_space(out)
    if upper:
        out = F.upper(out)
    return out


def split_token(c: str | Column, sep: str, index: int) -> Column:
    """Zero-based token of a split on a literal separator; NULL when missing."""
    return F.get(F.split(col(c), "\\Q" + sep + "\\E"), index)


def array_element(c: str | Column, index: int, safe: bool = True) -> Column:
    """Zero-based element; NULL when out of range if `safe`, an error otherwise."""
    return F.get(col(c), index) if safe else col(c).getItem(index)


def struct_fields(**fields: str | Column) -> Column:
    """A named record built from columns."""
    return F.struct(*[col(v).alias(k) for k, v in fields.items()])


def flatten_struct(c: str | Column, names: Iterable[str], prefix: str = "") -> list[Column]:
    """The fields of a record as top-level columns."""
    c = col(c)
    return [c.getField(n).alias(prefix + n) for n in names]


def date_parts(c: str | Column) -> tuple[Column, Column, Column]:
    """Date, year and month of a date or timestamp."""
    c = col(c)
    return F.to_date(c), F.year(c), F.month(c)


def day_start(d: _dt.date, data_type: T.DataType) -> Column:
    """Midnight of `d` as a literal of the given type, for range tests on raw columns."""
    if isinstance(data_type, T.DateType):
        return F.lit(d)
    text = F.lit(f"{d.isoformat()} 00:00:00")
    if isinstance(data_type, T.TimestampNTZType):
        return text.cast(T.TimestampNTZType())
    return text.cast(T.TimestampType())


def microseconds(ts: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp without time zone, the same in every session time zone."""
    # `timestamp_diff` would read the time in the session's zone, where some times exist twice or not at all.
    since = (col(ts) - F.lit(EPOCH_NTZ).cast(T.TimestampNTZType())).cast("interval second")
    return (since.cast("decimal(20,6)") * 1_000_000).cast(T.LongType())


def whole_seconds(ts: str | Column) -> Column:
    """Seconds since the epoch, rounded down, of a timestamp without time zone."""
    micros = microseconds(ts)
    # Subtracting the non-negative remainder makes the division exact, also before 1970.
    whole = micros - F.pmod(micros, F.lit(1_000_000))
    return (whole / F.lit(1_000_000)).cast(T.LongType())


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole-second boundaries between two timestamps: both are truncated first."""
    return whole_seconds(end) - whole_seconds(start)


def cast_value(c: str | Column, data_type: T.DataType | str, safe: bool = False) -> Column:
    """Strict cast, or with `safe` a cast that gives NULL on failure."""
    c = col(c)
    return c.try_cast(data_type) if safe else c.cast(data_type)


def typed_null(data_type: T.DataType | str) -> Column:
    return F.lit(None).cast(data_type)


def parse_tags(c: str | Column) -> Column:
    """Comma-separated tag text to a list: pieces trimmed, empty ones dropped, order kept."""
    pieces = F.transform(F.split(col(c), ","), trim_space)
    return F.filter(pieces, lambda t: t != F.lit(""))


def empty_to_null(arr: Column) -> Column:
    """An empty list becomes NULL, matching SQL engines whose aggregates give NULL for no input."""
    return F.when(F.size(arr) > 0, arr)
