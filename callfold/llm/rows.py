"""Telling rows apart that have no key of their own, and columns of one's own among those of the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfold.session import new_run_tag, shared_root


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` has it in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _is_stored(df: DataFrame) -> bool:
    """Whether the table is a Parquet folder as it was read, without any step after."""
    plan = df._jdf.queryExecution().analyzed()
    return plan.nodeName() == "LogicalRelation" and "_metadata" not in df.columns and plan.toString().strip().endswith("] parquet")


def with_row_keys(df: DataFrame) -> tuple[DataFrame, str]:
    """`df` with a different value in each row, and that column's name; a row keeps it however often it is read.

    Rows read straight from Parquet files are known by their file and place in it. Those of any other
    table are written once under the shared checkpoint folder, with a number each.
    """
    spark, key = df.sparkSession, unused_name(df, "row_key")
    if _is_stored(df):
        place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
        return df.withColumn(key, place), key
    path = f"{shared_root(spark)}/keyed-{new_run_tag()}"
    df.withColumn(key, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path), key
