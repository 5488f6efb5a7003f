"""Percentiles of handle times from small summaries that can be merged for any period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfold.functions.columns import trim_space

#: Size of a summary's levels. Ranks are then right to about 0.2 % of the legs, merged or not; up to
#: this many legs they are exact. A summary stays below some 40 kB however many legs it covers.
SKETCH_SIZE = 1600


def daily_summaries(legs: DataFrame) -> DataFrame:
    """Per queue (trimmed) and day: ``legs`` and ``handle_times``, a quantile sketch."""
    return legs.groupBy(trim_space("skill_name").alias("queue_name"), "call_date").agg(
        F.count(F.lit(1)).alias("legs"), F.kll_sketch_agg_bigint("aht", SKETCH_SIZE).alias("handle_times")
    )


def merged_percentiles(summaries: DataFrame, keys: Sequence[Column], percents: Sequence[int] = (50, 90, 99)) -> DataFrame:
    """Per `keys`, the number of legs and the handle times at the given percents, from `daily_summaries` alone."""
    merged = summaries.groupBy(*keys).agg(F.sum("legs").alias("legs"), F.kll_merge_agg_bigint("handle_times", SKETCH_SIZE).alias("__merged"))
    found = [F.kll_sketch_get_quantile_bigint("__merged", F.lit(p / 100)).alias(f"p{p}") for p in percents]
    return merged.select("*", *found).drop("__merged")


def monthly_percentiles(summaries: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of the handle times per queue and calendar month."""
    return merged_percentiles(summaries, [F.col("queue_name"), F.trunc("call_date", "month").alias("month")])
