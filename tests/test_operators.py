"""Operators, sources, sinks and the streaming audit, checked against brute force or round trips."""

import datetime as dt
import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callfold import jobs
from callfold.functions.columns import parse_tags, seconds_between, split_token, trim_space, whole_seconds
from callfold.operators.filters import calendar_filter, filter_any_tag, project_replace, rule_with_exception
from callfold.operators.joins import reconcile_outer
from callfold.operators.shaping import number_in_order, preview_ends, union_padded
from callfold.sources.landing import conform_types, serialize_nested
from callfold.sources.sinks import publish_table, query_to_table, read_published, rewrite_table, sample_ingest, update_where
from callfold.sources.tables import SchemaMismatch, conform_to, scan_table
from callfold.schemas import BOT_SESSIONS, SEGMENTS
from callfold.streaming.load_audit import read_running_counts, start_load_audit_stream, stream_locations
from tests import builders as b


def test_number_in_order_matches_sorted_positions(spark):
    rng = random.Random(7)
    words = {"".join(rng.choice("abcXYZé ") for _ in range(rng.randint(1, 6))) for _ in range(500)}
    df = spark.createDataFrame([(w,) for w in words], "tag string").repartition(7)
    got = [(r["pos"], r["tag"]) for r in number_in_order(df, "tag").collect()]
    expected = list(enumerate(sorted(words, key=lambda s: s.encode("utf-8")), start=1))
    assert sorted(got) == expected


def test_positions_hold_when_partitions_are_merged_afterwards(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else so few rows share one partition
    try:
        numbered = number_in_order(spark.range(500).select(F.format_string("%04d", "id").alias("tag")), "tag")
        assert numbered.rdd.getNumPartitions() > 1
        got = [(r["pos"], r["tag"]) for r in numbered.coalesce(1).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sorted(got) == [(i + 1, f"{i:04d}") for i in range(500)]


def test_lists_of_integers_land_as_text(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, None)], "id int, marks array<int>")
    described = conform_types(df, [{"name": "id", "type": "INTEGER"}, {"name": "marks", "type": "INTEGER"}])
    assert [r["marks"] for r in described.orderBy("id").collect()] == ["[1,2]", None]
    assert dict(conform_types(df).dtypes) == {"id": "bigint", "marks": "string"}


def test_partitioned_publish_writes_about_one_file_per_date(spark, data_dir):
    fact = jobs.contact_fact_v2(spark, f"{data_dir}/sf0.001")
    table = publish_table(fact, "fact_by_date", partition_by=["call_date"])
    days = fact.select("call_date").distinct().count()
    assert table.rows == fact.count() and len(spark.read.parquet(table.path).inputFiles()) <= 1.1 * days + 1


def test_number_in_order_on_empty_input(spark):
    df = spark.createDataFrame([], "tag string")
    assert number_in_order(df, "tag").count() == 0


def test_preview_ends_overlap_below_twice_n(spark):
    df = spark.range(1, 61).withColumnRenamed("id", "k")
    out = preview_ends(df, ["k"], 50).collect()
    assert {r["total_records"] for r in out} == {60}
    first = [r["k"] for r in sorted((r for r in out if r["part"] == "first"), key=lambda r: r["pos"])]
    last = [r["k"] for r in sorted((r for r in out if r["part"] == "last"), key=lambda r: r["pos"])]
    assert first == list(range(1, 51))
    assert last == list(range(11, 61))


def test_preview_ends_with_few_rows(spark):
    df = spark.range(1, 4).withColumnRenamed("id", "k")
    out = preview_ends(df, ["k"], 50).collect()
    assert sorted((r["part"], r["pos"], r["k"]) for r in out) == [
        ("first", 1, 1), ("first", 2, 2), ("first", 3, 3), ("last", 1, 1), ("last", 2, 2), ("last", 3, 3)
    ]


def test_parse_tags_and_any_tag_filter(spark):
    df = spark.createDataFrame(
        [(1, " a, ,b,a,"), (2, ""), (3, None), (4, "Reporting,kpi"), (5, " kpi\t")], "id long, tags_csv string"
    )
    tagged = df.select("id", parse_tags("tags_csv").alias("tags"))
    assert {r["id"]: r["tags"] for r in tagged.collect()} == {
        1: ["a", "b", "a"], 2: [], 3: None, 4: ["Reporting", "kpi"], 5: ["kpi"]
    }
    assert sorted(r["id"] for r in filter_any_tag(tagged, "tags", ["kpi", "reporting"]).collect()) == [4, 5]
    assert filter_any_tag(tagged, "tags", []).count() == 5


def test_trim_split_and_seconds(spark):
    df = spark.createDataFrame(
        [("　\tQ1  ", "c_10_x", dt.datetime(1969, 12, 31, 23, 59, 59, 500000), dt.datetime(1970, 1, 1, 0, 0, 1))],
        "q string, orig string, a timestamp_ntz, b timestamp_ntz",
    )
    r = df.select(
        trim_space("q").alias("t"),
        split_token("orig", "_", 1).alias("agent"),
        split_token("orig", "_", 5).alias("missing"),
        whole_seconds("a").alias("wa"),
        seconds_between("a", "b").alias("gap"),
    ).first()
    assert (r["t"], r["agent"], r["missing"], r["wa"], r["gap"]) == ("Q1", "10", None, -1, 2)


def test_rule_with_exception_drops_null_selector(spark):
    df = spark.createDataFrame([("X", "s"), ("X", "w"), ("Y", "s"), ("Y", "w"), (None, "w")], "g string, f string")
    sel = F.col("g") == "X"
    out = rule_with_exception(df, sel, F.col("f") != "s", F.col("f") == "s")
    assert sorted((r["g"], r["f"]) for r in out.collect()) == [("X", "s"), ("Y", "w")]


def test_calendar_filter_merges_adjacent_years(spark):
    df = spark.createDataFrame([(dt.date(y, 6, 1),) for y in range(2022, 2028)], "d date")
    assert sorted(r["d"].year for r in calendar_filter(df, "d", [2024, 2025, 2026]).collect()) == [2024, 2025, 2026]
    assert [r["d"].year for r in calendar_filter(df, "d", [2023], 6).collect()] == [2023]


def test_reconcile_outer_keeps_null_keys_apart(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), (None, 3)], "k string, lv int")
    right = spark.createDataFrame([("a", 10), ("b", 20), (None, 30)], "k string, rv int")
    out = reconcile_outer(left, right, "k", label="side")
    assert sorted(((r["k"], r["lv"], r["rv"], r["side"]) for r in out.collect()), key=repr) == sorted(
        [("a", 1, 10, "both"), ("b", None, 20, "right"), (None, 2, None, "right"), (None, 3, None, "right"),
         (None, None, 30, "right")],
        key=repr,
    )


def test_reconcile_outer_repeats_a_hot_right_key(spark):
    left = spark.createDataFrame([(f"k{i}", i) for i in range(20)] + [(None, -1)], "k string, lv int")
    right_rows = [("k0", 7)] * 500 + [(f"k{i}", i) for i in range(15, 30)] + [(None, 99)] * 40
    right = spark.createDataFrame(right_rows, "k string, rv int").repartition(5)
    out = reconcile_outer(left, right, "k", label="side")
    expected = []
    left_rows = [(f"k{i}", i) for i in range(20)] + [(None, -1)]
    for rk, rv in right_rows:
        hits = [lv for lk, lv in left_rows if lk is not None and lk == rk]
        expected += [(rk, lv, rv, "both") for lv in hits] or [(rk, None, rv, "right")]
    for lk, lv in left_rows:
        if lk is None or lk not in {rk for rk, _ in right_rows}:
            expected.append((lk, lv, None, "right" if lk is None else "left"))
    got = [(r["k"], r["lv"], r["rv"], r["side"]) for r in out.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_reconcile_outer_attaches_a_rollup_as_a_later_join_would(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("d", 3), (None, 4)], "k string, lv int")
    right = spark.createDataFrame([("a", 10), ("c", 20), ("c", 20), ("e", 30), (None, 40)], "k string, rv int")
    rollup = spark.createDataFrame([("a", "A", [1]), ("b", None, [2]), ("c", "C", None), (None, "N", [3]), ("z", "Z", [4])], "k string, x string, y array<int>")
    later = reconcile_outer(left, right, "k", label="side").join(rollup, "k", "left")
    got = reconcile_outer(left, right, "k", label="side", rollup=rollup)
    assert got.columns[:4] == ["k", "lv", "rv", "side"]
    assert sorted(map(repr, got.select(*later.columns).collect())) == sorted(map(repr, later.collect()))


def test_project_replace_and_union_padded(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    out = project_replace(df, drop=["a"], add={"b": F.upper("b"), "c": F.col("a") + 1})
    assert out.columns == ["b", "c"] and out.first()["b"] == "X" and out.first()["c"] == 2
    other = spark.createDataFrame([("y",)], "b string")
    assert union_padded(out, other).count() == 2


def test_serialize_nested_round_trip(spark):
    schema = "id int, agents array<struct<agent_id:string,first_category:string>>"
    df = spark.createDataFrame([(1, [("9", None), (None, "B")]), (2, None), (3, [])], schema)
    out = {r["id"]: r["agents"] for r in serialize_nested(df).collect()}
    assert json.loads(out[1]) == [{"agent_id": "9", "first_category": None}, {"agent_id": None, "first_category": "B"}]
    assert out[2] is None and json.loads(out[3]) == []


def test_conform_types_maps_warehouse_names(spark):
    bots = b.bot_sessions(spark, {"is_voicebot": 1, "is_has_queue": 0}, {"is_voicebot": None, "is_has_queue": 3})
    descriptor = {"is_voicebot": "bool", "is_has_queue": "FLOAT64", "customer_id": "GEOGRAPHY", "market_code": "string"}
    out = conform_types(bots, descriptor)
    assert out.columns == bots.columns
    assert dict(out.dtypes)["is_voicebot"] == "boolean" and dict(out.dtypes)["is_has_queue"] == "double"
    assert sorted(((r["is_voicebot"], r["is_has_queue"]) for r in out.collect()), key=repr) == [(None, 3.0), (True, 0.0)]


def test_scan_rejects_missing_or_unreadable_columns(spark):
    folder = tempfile.mkdtemp(prefix="callfold-scan-")
    good = b.segments(spark, {})
    good.drop("queue_name").write.parquet(f"{folder}/missing/segments.parquet")
    with pytest.raises(SchemaMismatch, match="queue_name"):
        scan_table(spark, f"{folder}/missing", "segments")
    good.withColumn("talk_time_second", F.lit("long")).write.parquet(f"{folder}/badtype/segments.parquet")
    with pytest.raises(SchemaMismatch, match="talk_time_second"):
        scan_table(spark, f"{folder}/badtype", "segments")
    good.withColumn("extra", F.lit(1)).withColumn("agent_bp_number", F.lit(5).cast("int")).write.parquet(
        f"{folder}/wide/segments.parquet"
    )
    scanned = scan_table(spark, f"{folder}/wide", "segments")
    assert scanned.schema == SEGMENTS
    assert scanned.first()["agent_bp_number"] == 5
    with pytest.raises(SchemaMismatch):
        conform_to(good.drop("message_type"), SEGMENTS)


def test_publish_replaces_by_name_and_rewrite_reads_the_old_version(spark):
    location = tempfile.mkdtemp(prefix="callfold-tables-")
    first = publish_table(spark.range(5), "demo_counts", location)
    second = publish_table(spark.range(3), "demo_counts", location)
    assert (first.rows, second.rows) == (5, 3)
    assert first.path != second.path and os.path.exists(first.path)
    assert spark.table("demo_counts").count() == 3
    third = rewrite_table(spark, "demo_counts", lambda df: df.union(df), location)
    assert third.rows == 6 and spark.table("demo_counts").count() == 6
    assert read_published(spark, second).count() == 3


def test_update_where_leaves_other_rows(spark):
    df = spark.createDataFrame([("a", None, "X"), ("b", "P", "Y")], "id string, code string, fallback string")
    out = update_where(df, F.col("code").isNull(), {"code": F.col("fallback")})
    assert sorted((r["id"], r["code"]) for r in out.collect()) == [("a", "X"), ("b", "P")]


def test_sample_ingest_writes_at_most_limit_rows_of_the_source(spark):
    location = tempfile.mkdtemp(prefix="callfold-samples-")
    src = b.bot_sessions(spark, *[{"conversation_id": f"s{i % 4}"} for i in range(10)])
    table = sample_ingest(src, "bot_sample", limit=6, location=location)
    sample = read_published(spark, table)
    assert table.rows == sample.count() == 6
    assert sample.schema == src.schema
    from collections import Counter

    source_rows = Counter(tuple(r) for r in src.collect())
    sampled_rows = Counter(tuple(r) for r in sample.collect())
    assert all(n <= source_rows[row] for row, n in sampled_rows.items())
    again = sample_ingest(src, "bot_sample", limit=20, location=location)
    assert again.rows == 10 and spark.table("bot_sample").count() == 10


def test_query_to_table_stores_nested_values_as_text(spark):
    location = tempfile.mkdtemp(prefix="callfold-results-")
    spark.createDataFrame([(i % 3, f"v{i}") for i in range(120)], "g int, v string").createOrReplaceTempView("demo_src")
    result = query_to_table(
        spark, "SELECT g, v, array(v, v) AS pair FROM demo_src", "demo_result", order_by=["g", "v"], n=50, location=location
    )
    assert result.total_records == 120
    stored = read_published(spark, result.table)
    assert dict(stored.dtypes)["pair"] == "string"
    parts = result.preview.groupBy("part").count().collect()
    assert {r["part"]: r["count"] for r in parts} == {"first": 50, "last": 50}


def test_streaming_audit_resumes_without_double_counting(spark):
    base = tempfile.mkdtemp(prefix="callfold-stream-")
    source = f"{base}/bot_sessions"
    feb = dt.datetime(2026, 2, 10, 8)
    b.bot_sessions(spark, {"conversation_start_datetime": feb}, {}).write.parquet(source)
    locations = stream_locations(spark, source, "audit-test")
    query, _ = start_load_audit_stream(spark, source, BOT_SESSIONS, locations=locations, files_per_batch=1)
    query.awaitTermination()
    assert [tuple(r) for r in read_running_counts(spark, locations.table).collect()] == [(2, 1)]
    query, _ = start_load_audit_stream(spark, source, BOT_SESSIONS, locations=locations)
    query.awaitTermination()
    assert [tuple(r) for r in read_running_counts(spark, locations.table).collect()] == [(2, 1)]
    late = dt.datetime(2026, 2, 28, 23, 59)
    b.bot_sessions(spark, {"conversation_start_datetime": late}, {"conversation_start_datetime": None}).write.mode(
        "append"
    ).parquet(source)
    query, _ = start_load_audit_stream(spark, source, BOT_SESSIONS, locations=locations)
    query.awaitTermination()
    assert [tuple(r) for r in read_running_counts(spark, locations.table).collect()] == [(4, 2)]


def test_stream_source_of_a_single_file(spark):
    base = tempfile.mkdtemp(prefix="callfold-onefile-")
    path = f"{base}/bot_sessions.parquet"
    b.bot_sessions(spark, {}).coalesce(1).write.parquet(f"{base}/staging")
    staged = [f for f in os.listdir(f"{base}/staging") if f.endswith(".parquet")][0]
    os.link(f"{base}/staging/{staged}", path)
    from callfold.streaming.load_audit import stream_source

    assert stream_source(spark, path, BOT_SESSIONS) == (base, "bot_sessions.parquet")
    assert stream_source(spark, f"{base}/staging", BOT_SESSIONS) == (f"{base}/staging", None)


def test_types_of_declared_schemas_are_nullable():
    assert all(f.nullable for f in BOT_SESSIONS.fields)
    assert isinstance(SEGMENTS["conversation_date"].dataType, T.DateType)


def test_sizing_conf_scales_with_the_input():
    from callfold.session import sizing_conf

    small = sizing_conf(10 * 1024**2)
    big = sizing_conf(10 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 8
    assert int(big["spark.sql.shuffle.partitions"]) == 10 * 1024**4 // (256 * 1024**2)
    assert int(sizing_conf(10**18)["spark.sql.shuffle.partitions"]) == 200_000
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 1024**2)


def test_command_line_runner_writes_a_job_result(spark, data_dir):
    from callfold import jobs as job_module
    from callfold.cli import job_names, main

    assert "contact_fact_v2" in job_names() and "load_audit_stream" in job_names()
    out = tempfile.mkdtemp(prefix="callfold-cli-") + "/channel_volume"
    root = f"{data_dir}/sf0.001"
    assert main(["channel_volume", "--root", root, "--out", out]) == 0
    stored = sorted((tuple(r) for r in spark.read.parquet(out).collect()), key=repr)
    direct = sorted((tuple(r) for r in job_module.channel_volume(spark, root).collect()), key=repr)
    assert stored == direct
    with pytest.raises(SystemExit):
        main(["load_audit_stream", "--root", root, "--out", out + "2"])


def test_command_line_runner_publishes_a_named_table(spark, data_dir):
    from callfold.cli import main

    root = f"{data_dir}/sf0.001"
    location = tempfile.mkdtemp(prefix="callfold-cli-tables-")
    args = ["queue_profile", "--root", root, "--table", "cli_queue_profile", "--location", location]
    assert main(args) == 0
    first = spark.table("cli_queue_profile").count()
    assert main(args) == 0
    assert spark.table("cli_queue_profile").count() == first > 0
    assert len(os.listdir(f"{location}/cli_queue_profile")) == 2



def test_table_sample_job_takes_whole_source_rows(spark, data_dir):
    from collections import Counter

    from callfold import jobs as job_module

    root = f"{data_dir}/sf0.01"
    sample = job_module.table_sample_ingest(spark, root)
    source = job_module.conform_types(spark, root)
    assert sample.count() == min(1000, source.count())
    assert [f.name for f in sample.schema.fields] == [f.name for f in source.schema.fields]
    source_rows = Counter(tuple(r) for r in scan_table(spark, root, "bot_sessions").collect())
    sampled_rows = Counter(tuple(r) for r in sample.collect())
    assert all(n <= source_rows[row] for row, n in sampled_rows.items())


def test_failed_publish_leaves_the_previous_version_readable(spark):
    from pyspark.errors import PySparkException

    location = tempfile.mkdtemp(prefix="callfold-failed-publish-")
    good = spark.createDataFrame([(i, f"v{i}") for i in range(5)], "id int, v string")
    publish_table(good, "resilient_table", location)
    # A result that fails while it is being written, as a lost or broken task would.
    failing = good.repartition(3).select("id", F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("v")).alias("v"))
    with pytest.raises(PySparkException):
        publish_table(failing, "resilient_table", location)
    assert sorted(tuple(r) for r in spark.table("resilient_table").collect()) == [(i, f"v{i}") for i in range(5)]
    with pytest.raises(PySparkException):
        rewrite_table(spark, "resilient_table", lambda df: df.select("id", F.raise_error(F.lit("boom")).cast("string").alias("v")))
    assert spark.table("resilient_table").count() == 5


def test_publish_refuses_to_replace_a_managed_table(spark):
    location = tempfile.mkdtemp(prefix="callfold-managed-")
    rows = spark.createDataFrame([(1,)], "id int")
    rows.write.mode("overwrite").saveAsTable("someone_elses_table")
    with pytest.raises(ValueError):
        publish_table(rows, "someone_elses_table", location)
    assert spark.table("someone_elses_table").count() == 1
    spark.sql("DROP TABLE someone_elses_table")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reconcile_outer_matches_a_brute_force_full_join(spark, seed):
    rng = random.Random(seed)
    keys = ["a", "b", "c", "d", None]
    left_rows = [(rng.choice(keys), i) for i in range(rng.randint(0, 25))]
    right_rows = [(rng.choice(keys), 100 + i) for i in range(rng.randint(0, 25))]
    left = spark.createDataFrame(left_rows, "k string, lv int").repartition(rng.randint(1, 4))
    right = spark.createDataFrame(right_rows, "k string, rv int").repartition(rng.randint(1, 4))
    got = [(r["k"], r["lv"], r["rv"], r["side"]) for r in reconcile_outer(left, right, "k", label="side").collect()]
    expected = []
    for lk, lv in left_rows:
        hits = [rv for rk, rv in right_rows if lk is not None and rk == lk]
        expected += [(lk, lv, rv, "both") for rv in hits] or [(lk, lv, None, "right" if lk is None else "left")]
    for rk, rv in right_rows:
        if rk is None or rk not in {lk for lk, _ in left_rows if lk is not None}:
            expected.append((rk, None, rv, "right"))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_stream_source_of_an_empty_folder(spark):
    from callfold.streaming.load_audit import stream_source

    base = tempfile.mkdtemp(prefix="callfold-empty-")
    b.bot_sessions(spark).write.parquet(f"{base}/landing")
    assert stream_source(spark, f"{base}/landing", BOT_SESSIONS) == (f"{base}/landing", None)


def test_running_counts_are_zero_before_any_file(spark):
    locations = stream_locations(spark, tempfile.mkdtemp(prefix="landing-"), "nothing-yet")
    assert [tuple(r) for r in read_running_counts(spark, locations.table).collect()] == [(0, 0)]
