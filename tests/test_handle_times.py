"""Percentiles from merged summaries, held against all handle times."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from callfold import jobs
from callfold.functions.columns import trim_space
from callfold.plans import handle_times


def within_bounds(values, share, found):
    n = len(values)
    return sum(v < found for v in values) <= (share + 0.01) * n and sum(v <= found for v in values) >= (share - 0.01) * n and found in values


def test_monthly_percentiles(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        legs = jobs.agent_segments(spark, root).select(trim_space("skill_name"), F.trunc("call_date", "month"), "aht").collect()
        groups = defaultdict(list)
        for queue, month, aht in legs:
            groups[queue, month].append(aht)
        found = {(r.queue_name, r.month): r for r in jobs.handle_time_percentiles(spark, root).collect()}
        assert found.keys() == groups.keys() and sum(r.legs for r in found.values()) == len(legs)
        for key, r in found.items():
            assert r.legs == len(groups[key]) and r.p50 <= r.p90 <= r.p99
            assert all(within_bounds(groups[key], s, v) for s, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)))


def test_ranks_stay_within_the_bound_after_merging_large_summaries(spark):
    rng = random.Random(9)
    values = [int(rng.paretovariate(0.7) * 60) for _ in range(120_000)]
    rows = spark.createDataFrame([(" Q", i % 40, v) for i, v in enumerate(values)], "skill_name string, day int, aht bigint").repartition(6)
    legs = rows.withColumn("call_date", F.date_add(F.lit("2025-01-01").cast("date"), F.col("day")))
    summaries = handle_times.daily_summaries(legs)
    assert summaries.agg(F.max(F.octet_length("handle_times"))).first()[0] < 60_000
    (row,) = handle_times.merged_percentiles(summaries, [F.col("queue_name")], [1, 50, 90, 99]).collect()
    assert all(within_bounds(values, s, v) for s, v in ((0.01, row.p1), (0.5, row.p50), (0.9, row.p90), (0.99, row.p99)))
