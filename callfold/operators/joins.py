"""Equi-joins of the contact-fact build.

Joins are plain equi-joins: Spark broadcasts a side that is small enough and otherwise shuffles both.
In the full outer join, rows of the repeating side without a key can never match, so they are spread
by their content instead of piling up in one task; equal rows of that side are counted before the join
and repeated after it, so a key carried by many rows isn't buffered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfold.functions.columns import array_element, trim_space


def lookup_trimmed(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str,
) -> DataFrame:
    """Left lookup with both keys stripped of edge white space; case-sensitive.

    The dimension key is replaced by its trimmed form and dropped from the
    output, so the left key keeps its original spacing.
    """
    keyed = dim.withColumn(dim_key, trim_space(F.col(dim_key))).where(F.col(dim_key).isNotNull())
    joined = df.join(keyed, trim_space(df[key]) == keyed[dim_key], "left")
    return joined.drop(keyed[dim_key])


def attach_rollup(df: DataFrame, rollup: DataFrame, key: str) -> DataFrame:
    """Left join to a table that holds at most one row per key."""
    return df.join(rollup, on=key, how="left")


def lookup_first_element(
    df: DataFrame,
    dim: DataFrame,
    array_col: str,
    dim_key: str,
) -> DataFrame:
    """Left lookup on the first element of a list; NULL or empty lists match nothing.

    Repeated dimension keys repeat the row, as a plain join does.
    """
    keyed = dim.where(F.col(dim_key).isNotNull())
    joined = df.join(keyed, array_element(df[array_col], 0) == keyed[dim_key], "left")
    return joined.drop(keyed[dim_key])


def reconcile_outer(
    left: DataFrame,
    right: DataFrame,
    key: str,
    shared: Sequence[str] = (),
    label: str | None = None,
    labels: tuple[str, str, str] = ("left", "right", "both"),
    rollup: DataFrame | None = None,
) -> DataFrame:
    """Full outer join on `key` (any multiplicity on either side); shared columns prefer the left value.

    Output: the coalesced key, the shared columns, the remaining left and right
    columns, and optionally a label telling whether the row came from the left
    only, the right only or both. The label tests the key, so a left row with a
    NULL key is labelled right-only, as the contact labels require.

    `left` is a rollup with few rows per key. `right` may repeat rows and have many without a key; its
    columns must be of types that can be grouped. Both are read once.

    `rollup` holds at most one row per key, whose columns are attached to the output as `attach_rollup`
    does. Both sides take them before they meet, while they still lie by key: attached afterwards, they
    would need the joined rows, the widest of all, moved once more.
    """
    left_only, right_only, both = labels
    lk, rk = "__left_key", "__right_key"
    lcols = [c for c in left.columns if c != key]
    rcols = [c for c in right.columns if c != key]
    lsel = left.select(F.col(key).alias(lk), *[F.col(c).alias("__l_" + c) for c in lcols])
    rsel = right.select(F.col(key).alias(rk), *[F.col(c).alias("__r_" + c) for c in rcols])

    counted = rsel.groupBy(*rsel.columns).agg(F.count(F.lit(1)).alias("__n"))
    place = F.concat(F.lit("no key "), F.xxhash64(*rsel.columns).cast("string"))
    counted = counted.withColumn("__place", F.coalesce(F.col(rk).cast("string"), place))
    attached = [c for c in rollup.columns if c != key] if rollup is not None else []
    if rollup is not None:

        def looked_up(name: str) -> DataFrame:
            return rollup.select(F.col(key).cast("string").alias("__rollup_key"), F.struct(*attached).alias(name))

        lsel = lsel.join(looked_up("__l_rollup"), F.col(lk).cast("string") == F.col("__rollup_key"), "left").drop("__rollup_key")
        found = (F.col("__place") == F.col("__rollup_key")) & F.col(rk).isNotNull()
        counted = counted.join(looked_up("__r_rollup"), found, "left").drop("__rollup_key")
    same = (F.col(lk).cast("string") == F.col("__place")) & F.col(rk).isNotNull()
    matched = lsel.join(counted, same, "full")
    copies = F.sequence(F.lit(1), F.coalesce(F.col("__n"), F.lit(1)).cast("int"))
    repeated = matched.withColumn("__copy", F.explode(copies))

    out: list[Column] = [F.coalesce(F.col(lk), F.col(rk)).alias(key)]
    for c in shared:
        out.append(F.coalesce(F.col("__l_" + c), F.col("__r_" + c)).alias(c))
    out += [F.col("__l_" + c).alias(c) for c in lcols if c not in shared]
    out += [F.col("__r_" + c).alias(c) for c in rcols if c not in shared]
    if label is not None:
        out.append(
            F.when(F.col(lk).isNull(), F.lit(right_only))
            .when(F.col(rk).isNull(), F.lit(left_only))
            .otherwise(F.lit(both))
            .alias(label)
        )
    out += [F.coalesce("__l_rollup", "__r_rollup").getField(c).alias(c) for c in attached]
    return repeated.select(*out)
