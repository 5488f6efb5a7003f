"""Reading the sources with their declared schemas.

A source folder holds one Parquet table per source, ``<root>/<name>.parquet``.
Required columns and their types are checked against the file schema before
any row is read; a missing column or one whose type cannot be read as
declared fails with an error naming it. Only declared columns are returned, in
declared order, so later projections prune the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callfold.schemas import SOURCES


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it with an unreadable type."""


# Types that are read as the declared type without loss.
_WIDENS_TO: dict[type, tuple[type, ...]] = {
    T.LongType: (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    T.IntegerType: (T.ByteType, T.ShortType, T.IntegerType),
    T.DoubleType: (T.FloatType, T.DoubleType, T.ByteType, T.ShortType, T.IntegerType),
    T.StringType: (T.StringType, T.VarcharType, T.CharType),
    T.DateType: (T.DateType,),
    T.TimestampNTZType: (T.TimestampNTZType,),
    T.TimestampType: (T.TimestampType,),
    T.BooleanType: (T.BooleanType,),
}


def _readable(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    if isinstance(found, T.TimestampType) and isinstance(declared, T.TimestampNTZType):
        # Sessions that do not infer timestamp_ntz show zone-less Parquet times as timestamps;
        # they are re-read with the declared type (see `scan_table`).
        return True
    allowed = _WIDENS_TO.get(type(declared))
    return allowed is not None and isinstance(found, allowed)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def validate_schema(found: T.StructType, declared: T.StructType, source: str = "source") -> None:
    """Raise `SchemaMismatch` naming the first missing or unreadable column."""
    present = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in present:
            raise SchemaMismatch(f"{source}: required column {field.name!r} is missing")
        if not _readable(present[field.name], field.dataType):
            raise SchemaMismatch(
                f"{source}: column {field.name!r} has type {present[field.name].simpleString()}, "
                f"which cannot be read as {field.dataType.simpleString()}"
            )


def conform_to(df: DataFrame, declared: T.StructType, source: str = "source") -> DataFrame:
    """Validate `df` against `declared`, then keep exactly the declared columns and types."""
    validate_schema(df.schema, declared, source)
    if [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in declared.fields]:
        return df
    cols = []
    for field in declared.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def scan_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one source table, checked against its declared schema."""
    declared = schema if schema is not None else SOURCES.get(name)
    path = table_path(root, name)
    df = spark.read.parquet(path)
    if declared is None:
        return df
    validate_schema(df.schema, declared, name)
    wanted = {f.name: f.dataType for f in declared.fields}
    if any(isinstance(f.dataType, T.TimestampType) and isinstance(wanted.get(f.name), T.TimestampNTZType) for f in df.schema.fields):
        fields = [
            T.StructField(f.name, wanted[f.name], True) if isinstance(wanted.get(f.name), T.TimestampNTZType) else f
            for f in df.schema.fields
        ]
        df = spark.read.schema(T.StructType(fields)).parquet(path)
    return conform_to(df, declared, name)


def load_sources(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: scan_table(spark, root, n) for n in names}
