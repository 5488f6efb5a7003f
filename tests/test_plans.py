"""Physical plan shapes: no Python row functions, no cartesian products, pushed date windows,
one scan of the agent legs, and a full join that can spill."""

import contextlib
import io
import re

import pytest

from callfold import jobs
from callfold.config import DEFAULT_CONFIG

# Jobs that only build a plan (no tables written, no stream started).
PLAN_ONLY_JOBS = (
    "segments_scan",
    "agent_segments",
    "enrich_segments",
    "unmatched_queues",
    "queue_handle_time_daily",
    "queue_profile",
    "queue_zones",
    "human_conversations_v1",
    "human_conversations_v2",
    "conversation_market_v1",
    "bot_daily_sessions_v2",
    "contained_sessions_v1",
    "contained_sessions_v2",
    "bot_containment_daily",
    "bot_market_conflicts",
    "load_audit",
    "eligible_claims_v1",
    "eligible_claims_v2",
    "case_rollup_v1",
    "case_rollup_v2",
    "ticket_latest_state",
    "ticket_reopen_rate",
    "ticket_backlog_daily",
    "bot_recontact_rate",
    "post_call_rollup",
    "agent_category_mix",
    "serialize_nested",
    "unify_contacts_v1",
    "unify_contacts_v2",
    "contact_fact_v1",
    "contact_fact_v2",
    "fact_daily_volume",
    "fact_version_diff",
    "post_call_orphans",
    "skill_country_conflicts",
    "skill_dim_conflicts",
    "channel_volume",
    "source_row_counts",
    "source_monthly_counts",
    "conform_types",
    "parsed_tags",
    "tag_filter",
)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", PLAN_ONLY_JOBS)
def test_no_python_rows_or_cartesian_products(spark, small, name):
    plan = formatted_plan(getattr(jobs, name)(spark, small))
    assert not [node for node in FORBIDDEN if node in plan], name


@pytest.mark.parametrize("version", ["v1", "v2"])
def test_fact_plan_shape(spark, small, version):
    plan = formatted_plan(getattr(jobs, f"contact_fact_{version}")(spark, small))
    scans = re.split(r"\n\(\d+\) Scan parquet", plan)[1:]
    by_table = {}
    for scan in scans:
        table = re.search(r"Location: \w+ \[[^\]]*/(\w+)\.parquet\]", scan).group(1)
        by_table.setdefault(table, []).append(scan)
    start = DEFAULT_CONFIG.start.isoformat()
    for scan in by_table["segments"]:
        assert f"GreaterThanOrEqual(conversation_date,{start})" in scan
        assert "EqualTo(originating_direction_type,inbound)" in scan
    for scan in by_table["post_call"]:
        assert "GreaterThanOrEqual(load_datetime," in scan
    for scan in by_table["claims"]:
        assert "GreaterThanOrEqual(created_dt," in scan
    # Bot sessions carry twelve columns; every scan of them reads only the few it needs.
    for scan in by_table["bot_sessions"]:
        read = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
        assert 1 <= read.count(":") <= 8 and "customer_id" not in read
    assert plan.count("BroadcastExchange") >= 2


@pytest.mark.parametrize("version", ["v1", "v2"])
def test_building_the_fact_reads_each_leg_once_and_runs_no_job(spark, small, version):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plan-only", "building a plan")
    try:
        schemas = len(tracker.getJobIdsForGroup("plan-only"))
        for name in ("segments", "bot_sessions", "claims", "post_call", "skill_dim", "skill_country"):
            spark.read.parquet(f"{small}/{name}.parquet")
        footers = len(tracker.getJobIdsForGroup("plan-only")) - schemas
        fact = getattr(jobs, f"contact_fact_{version}")(spark, small)
        # Reading a table's schema is a job of its own; nothing else runs before the fact is asked for.
        assert len(tracker.getJobIdsForGroup("plan-only")) - schemas <= 3 * footers
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    plan = formatted_plan(fact)
    assert len(re.findall(r"Location: \w+ \[[^\]]*/segments\.parquet\]", plan)) == 1


def test_full_join_can_spill(spark, small):
    for version in ("v1", "v2"):
        physical = getattr(jobs, f"unify_contacts_{version}")(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" not in physical, version
        assert re.search(r"SortMergeJoin .*FullOuter", physical), version


@pytest.mark.parametrize("version", ["v1", "v2"])
def test_joined_contacts_are_not_moved_again_for_their_categories(spark, small, version):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to send to every task
    try:
        physical = getattr(jobs, f"contact_fact_{version}")(spark, small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    above, found, _ = physical.partition("FullOuter")
    assert found and "hashpartitioning(conversation_id" not in above
