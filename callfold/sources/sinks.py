"""Publishing results as named tables.

Every publish writes a new, never-overwritten folder under the table's
location and then points the table name at it. Readers of the old version are
not disturbed, a failed write leaves the previous version in place, and a
table can be rebuilt from a query over itself. Old versions are left for the
operator's retention policy; nothing here deletes files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callfold.operators.shaping import preview_ends
from callfold.session import new_run_tag, shared_root
from callfold.sources.landing import conform_types, describe_schema, serialize_nested


@dataclass(frozen=True)
class PublishedTable:
    name: str
    path: str
    rows: int


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def default_location(spark: SparkSession) -> str:
    """Where published tables live when no location is given: under the shared folder."""
    return f"{shared_root(spark)}/tables"


def _check_replaceable(spark: SparkSession, name: str) -> None:
    """Refuse to replace a name held by a managed table or a view.

    Published tables are external (their files live in version folders), so
    replacing one only moves the name. Dropping a managed table would delete
    files this library did not write.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} is a {kind.lower()} table or view; refusing to replace it")


def publish_table(
    df: DataFrame,
    name: str,
    location: str | None = None,
    partition_by: Sequence[str] = (),
) -> PublishedTable:
    """Create or replace table `name` with the rows of `df`; returns the row count written."""
    spark = df.sparkSession
    base = (location or default_location(spark)).rstrip("/")
    path = f"{base}/{name.replace('.', '/')}/version={new_run_tag()}"
    if partition_by:
        # Rows of a partition come together first, or every task would write a file for each of them.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _check_replaceable(spark, name)
    writer.save(path)
    if spark.catalog.tableExists(name):
        # The table is external (checked above): dropping it forgets the name, no files are removed.
        spark.sql(f"DROP TABLE {_quoted(name)}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {_quoted(name)}")
    rows = spark.read.parquet(path).count()
    return PublishedTable(name, path, rows)


def replace_partitions(spark: SparkSession, name: str, df: DataFrame, column: str, values: Sequence[str]) -> None:
    """Replace the partitions `values` of a published table by the rows of `df`; others keep their files.

    `df` may read the table itself: the new files go to a folder of their own, and each partition is
    pointed there once all are written. A value without rows loses its partition.
    """
    _check_replaceable(spark, name)
    path = f"{default_location(spark)}/{name.replace('.', '/')}/version={new_run_tag()}"
    df.hint("rebalance", column).write.mode("errorifexists").partitionBy(column).parquet(path)
    written = {r[0] for r in spark.read.schema(df.schema).parquet(path).select(column).distinct().collect()}
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {_quoted(name)}").collect()}
    for value in values:
        spec = f"PARTITION (`{column}` = '{value}')"
        place = f"LOCATION '{path}/{column}={value}'"
        if value not in written:
            spark.sql(f"ALTER TABLE {_quoted(name)} DROP IF EXISTS {spec}")
        elif f"{column}={value}" in known:
            spark.sql(f"ALTER TABLE {_quoted(name)} {spec} SET {place}")
        else:
            spark.sql(f"ALTER TABLE {_quoted(name)} ADD {spec} {place}")
    spark.catalog.refreshTable(name)


def read_published(spark: SparkSession, table: PublishedTable | str) -> DataFrame:
    if isinstance(table, PublishedTable):
        return spark.read.parquet(table.path)
    return spark.table(_quoted(table))


def rewrite_table(
    spark: SparkSession, name: str, fn: Callable[[DataFrame], DataFrame], location: str | None = None
) -> PublishedTable:
    """Replace a table with a query over that same table.

    The new version is written beside the old one before the name moves, so
    the query never reads a folder that is being overwritten.
    """
    current = spark.table(_quoted(name))
    return publish_table(fn(current), name, location)


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where `cond` is true; other rows (and NULL conditions) are unchanged."""
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})


def sample_ingest(
    df: DataFrame,
    name: str,
    limit: int = 1000,
    order_by: Sequence[str] | None = None,
    descriptor: Iterable[Mapping[str, str]] | None = None,
    location: str | None = None,
) -> PublishedTable:
    """Copy up to `limit` rows of a table, in landing types, into table `name`.

    Which rows are taken is open unless `order_by` is given; the limit is
    pushed into the scan. Returns the published table with the rows written.
    """
    descriptor = list(descriptor) if descriptor is not None else describe_schema(df.schema)
    sample = df.orderBy(*order_by).limit(limit) if order_by else df.limit(limit)
    return publish_table(conform_types(sample, descriptor), name, location)


@dataclass(frozen=True)
class QueryResult:
    total_records: int
    preview: DataFrame
    table: PublishedTable | None


def query_to_table(
    spark: SparkSession,
    sql: str,
    target: str | None = None,
    order_by: Sequence[str] | None = None,
    n: int = 50,
    location: str | None = None,
) -> QueryResult:
    """Run Spark SQL; store the whole result (nested values as text) and preview both ends.

    With a target the query runs once: the count and the preview are taken from the stored table.
    Without one, the count and each end of the preview run it.
    """
    result = spark.sql(sql)
    table = None
    if target is not None:
        table = publish_table(serialize_nested(result), target, location)
        result = read_published(spark, table)
    order = list(order_by) if order_by else list(result.columns)
    total = table.rows if table is not None else result.count()
    return QueryResult(total, preview_ends(result, order, n, total), table)
