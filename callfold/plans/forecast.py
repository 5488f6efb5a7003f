"""Forecasting each queue's daily agent legs."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfold.functions.columns import trim_space

TEST_DAYS = 28

#: The weight of a leg in the latest week.
ONE = 1 << 20


@dataclass(frozen=True)
class ForecastSettings:
    """`weeks` of history count, each half as much as those `half_life` weeks later.

    A queue's weekday profile is its own as far as it has legs, and that of all queues for
    `shared_legs` legs more.
    """

    weeks: int = 52
    half_life: float = 13.0
    shared_legs: float = 100.0


def daily_legs(legs: DataFrame) -> DataFrame:
    """Legs per queue and day: ``queue_name`` (trimmed), ``day``, ``legs``."""
    return legs.groupBy(trim_space("skill_name").alias("queue_name"), F.col("call_date").alias("day")).agg(F.count(F.lit(1)).alias("legs"))


def expected_legs(daily: DataFrame, start: _dt.date, settings: ForecastSettings) -> DataFrame:
    """Per queue and weekday, the legs expected on such a day from `start` on, from earlier days alone.

    The level is the queue's weighted mean over the weeks since it was first seen, the weekday's share
    of a week a blend of the queue's own and that of all queues.
    """
    weeks_ago = F.floor((F.datediff(F.lit(start), "day") - 1) / 7)
    past = daily.where(F.col("day") < F.lit(start)).withColumn("weeks_ago", weeks_ago).where(F.col("weeks_ago") < settings.weeks)
    decay = 0.5 ** (1 / settings.half_life)
    # Weights are whole numbers, so the sums don't depend on the order of the rows.
    weighted = F.sum(F.col("legs") * F.round(F.pow(F.lit(decay), F.col("weeks_ago")) * ONE).cast("bigint"))
    own = past.groupBy("queue_name", F.weekday("day").alias("weekday")).agg(weighted.alias("own"), F.max("weeks_ago").alias("oldest"))
    common = own.groupBy("weekday").agg(F.sum("own").alias("all"))  # seven rows
    shares = common.agg(F.map_from_entries(F.collect_list(F.struct("weekday", "all"))).alias("all"), F.sum("all").alias("sum"))
    found = shares.first()
    share = F.create_map(*[F.lit(x) for day in range(7) for x in (day, (found.all or {}).get(day, 0) / (found.sum or 1))])
    queues = own.groupBy("queue_name").agg(
        F.sum("own").alias("total"), F.max("oldest").alias("oldest"), F.map_from_entries(F.collect_list(F.struct("weekday", "own"))).alias("days")
    )
    weight_of_weeks = (1 - F.pow(F.lit(decay), F.col("oldest") + 1)) / (1 - decay)
    shared = settings.shared_legs * ONE
    profile = (F.coalesce(F.try_element_at("days", F.col("weekday")), F.lit(0)) + shared * share[F.col("weekday")]) / (F.col("total") + shared)
    each = queues.withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    return each.select("queue_name", "weekday", (F.col("total") / ONE / weight_of_weeks * profile).alias("forecast"))


def volume_forecast(daily: DataFrame, settings: ForecastSettings | None = None) -> DataFrame:
    """Per queue and each of the last 28 days: forecast from before them, what happened, and last week's number.

    Queues that are new in the test days are left out. `daily` is read several times, so it should be stored.
    """
    last = daily.agg(F.max("day")).first()[0]
    if last is None:
        return daily.select("queue_name", "day", F.lit(0.0).alias("forecast"), F.col("legs").alias("actual"), F.col("legs").alias("baseline"))
    start = last - _dt.timedelta(days=TEST_DAYS - 1)

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    days = F.sequence(F.lit(start), F.lit(last))
    grid = daily.where(F.col("day") < F.lit(start)).select("queue_name").distinct().withColumn("day", F.explode(days))
    grid = grid.withColumn("weekday", F.weekday("day"))
    expected = expected_legs(daily, start, settings or ForecastSettings())
    actual = daily.where(F.col("day") >= F.lit(start)).withColumnRenamed("legs", "actual")
    week_before = daily.where((F.col("day") < F.lit(start)) & (F.col("day") >= F.lit(start - _dt.timedelta(days=7))))
    week_before = week_before.select("queue_name", F.weekday("day").alias("weekday"), F.col("legs").alias("baseline"))
    joined = grid.join(expected, ["queue_name", "weekday"], "left").join(week_before, ["queue_name", "weekday"], "left")
    return joined.join(actual, ["queue_name", "day"], "left").select(
        "queue_name", "day", F.coalesce("forecast", F.lit(0.0)).alias("forecast"), count("actual"), count("baseline")
    )
