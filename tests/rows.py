"""Row comparison helpers: Spark and DuckDB results as order-free multisets of plain values."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

from callfold.schemas import SOURCES


def plain(value):
    """A hashable, engine-neutral form of a value (lists, records and numbers normalised)."""
    if isinstance(value, Row):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple((k, plain(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float):
        return round(value, 9) if math.isfinite(value) else value
    if isinstance(value, (datetime, date)):
        return value
    return value


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(plain(v) for v in row) for row in df.collect())


class DuckTables:
    """Runs SQL over a folder of source tables registered as views under their own names."""

    def __init__(self):
        self._connections: dict[str, duckdb.DuckDBPyConnection] = {}

    def connection(self, root: str) -> duckdb.DuckDBPyConnection:
        if root not in self._connections:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for name in SOURCES:
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
            self._connections[root] = con
        return self._connections[root]

    def rows(self, root: str, sql: str) -> tuple[list[str], Counter]:
        rel = self.connection(root).sql(sql)
        names = list(rel.columns)
        return names, Counter(tuple(plain(v) for v in row) for row in rel.fetchall())


def assert_same_rows(df: DataFrame, expected_names: list[str], expected: Counter, label: str = "") -> None:
    assert list(df.columns) == expected_names, f"{label}: columns {df.columns} != {expected_names}"
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
