"""Landing types: casting a table to the column types of a flat landing store.

A schema descriptor is a list of ``{"name", "type"[, "mode"]}`` records using
warehouse type names. Names map case-insensitively; any other name lands as
text. List and record columns become JSON text, NULL fields written as null.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Warehouse type name -> landing type; every other name lands as text.
LANDING_TYPES: dict[str, T.DataType] = {
    "STRING": T.StringType(),
    "INTEGER": T.LongType(),
    "INT64": T.LongType(),
    "FLOAT": T.DoubleType(),
    "FLOAT64": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "BOOL": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
    "DATETIME": T.TimestampNTZType(),
}


def landing_type(type_name: str) -> T.DataType:
    return LANDING_TYPES.get(type_name.upper(), T.StringType())


def _descriptor_map(descriptor: Iterable[Mapping[str, str]] | Mapping[str, str]) -> dict[str, str]:
    if isinstance(descriptor, Mapping):
        return dict(descriptor)
    return {d["name"]: d["type"] for d in descriptor}


def is_nested(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.ArrayType, T.StructType, T.MapType))


def serialize_nested(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """List, record and map columns as JSON text; NULL stays NULL, NULL fields are written."""
    targets = set(columns) if columns is not None else {f.name for f in df.schema.fields if is_nested(f.dataType)}
    out = []
    for f in df.schema.fields:
        if f.name in targets and is_nested(f.dataType):
            out.append(F.to_json(F.col(f.name), {"ignoreNullFields": "false"}).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def conform_types(df: DataFrame, descriptor: Iterable[Mapping[str, str]] | Mapping[str, str] | None = None) -> DataFrame:
    """Cast each described column to its landing type; names and order are unchanged.

    Without a descriptor, the column's own Spark type is described by its
    nearest warehouse name, so nested values still land as JSON text.
    """
    types = _descriptor_map(describe_schema(df.schema) if descriptor is None else descriptor)
    out = []
    for f in df.schema.fields:
        if f.name not in types:
            out.append(F.col(f.name))
            continue
        target = landing_type(types[f.name])
        c = F.col(f.name)
        if is_nested(f.dataType):
            # Lists and records land as text, whatever type is declared for their elements.
            c = F.to_json(c, {"ignoreNullFields": "false"})
        elif f.dataType != target:
            c = c.cast(target)
        out.append(c.alias(f.name))
    return df.select(*out)


def describe_schema(schema: T.StructType) -> list[dict[str, str]]:
    """A warehouse-style descriptor of a Spark schema (the inverse of `landing_type` where it exists)."""
    names = {
        T.StringType: "STRING",
        T.LongType: "INT64",
        T.IntegerType: "INT64",
        T.ShortType: "INT64",
        T.ByteType: "INT64",
        T.DoubleType: "FLOAT64",
        T.FloatType: "FLOAT64",
        T.BooleanType: "BOOL",
        T.TimestampType: "TIMESTAMP",
        T.TimestampNTZType: "DATETIME",
        T.DateType: "DATE",
    }
    out = []
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            name, mode = "RECORD" if isinstance(f.dataType.elementType, T.StructType) else "STRING", "REPEATED"
        elif isinstance(f.dataType, T.StructType):
            name, mode = "RECORD", "NULLABLE"
        else:
            name, mode = names.get(type(f.dataType), "STRING"), "NULLABLE"
        out.append({"name": f.name, "type": name, "mode": mode})
    return out
