"""Post-call analytics categories rolled up per conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfold.config import FactConfig
from callfold.functions.columns import split_token
from callfold.operators.aggregates import payload_of, sorted_records
from callfold.operators.filters import date_window

CATEGORIES = ("first_category", "second_category", "third_category")
AGENT_FIELDS = ("agent_id", *CATEGORIES)


def post_call_rollup(post_call: DataFrame, cfg: FactConfig) -> DataFrame:
    """Per conversation: every agent's categories ordered by agent id, and the first agent's three.

    Rows are kept by load time. The agent id is the second ``_`` token of the
    original id and sorts as text (so '10' precedes '9'), NULL first; records
    tied on it are ordered by their categories, which also decides the first.
    NULL conversation ids form one row.
    """
    rows = date_window(post_call, "load_datetime", cfg.start, cfg.window_end())
    rows = rows.select(
        "conversation_id",
        split_token("conversation_id_original", "_", 1).alias("agent_id"),
        *CATEGORIES,
    )
    records = sorted_records([], {n: F.col(n) for n in AGENT_FIELDS})
    rolled = rows.groupBy("conversation_id").agg(records.alias("__agents"))
    agents = payload_of(F.col("__agents"), AGENT_FIELDS)
    first = F.get(F.col("all_agents"), 0)
    return rolled.select("conversation_id", agents.alias("all_agents")).select(
        "conversation_id", "all_agents", *[first.getField(c).alias(c) for c in CATEGORIES]
    )


def agent_category_mix(post_call: DataFrame, legs: DataFrame, cfg: FactConfig) -> DataFrame:
    """Per agent, call month and first post-call category: conversations and post-call rows.

    Post-call rows (kept by load time) name their agent in the original id's
    second ``_`` token. They are matched, as text, to the agent numbers of the
    kept legs of the same conversation. The month is that of the agent's first
    leg in the conversation. Legs are first reduced to one row per
    (conversation, agent), so the join holds one row per key on that side and
    repeated post-call rows stream through it.
    """
    rows = date_window(post_call, "load_datetime", cfg.start, cfg.window_end())
    rows = rows.select(
        "conversation_id",
        split_token("conversation_id_original", "_", 1).alias("agent_id"),
        "first_category",
    ).where(F.col("conversation_id").isNotNull() & F.col("agent_id").isNotNull())
    pairs = (
        legs.where(F.col("conversation_id").isNotNull() & F.col("bp_executive_num").isNotNull())
        .groupBy("conversation_id", "bp_executive_num")
        .agg(F.min("call_date").alias("first_call_date"))
        .withColumn("agent_id", F.col("bp_executive_num").cast("string"))
    )
    matched = rows.join(pairs, ["conversation_id", "agent_id"], "inner")
    return matched.groupBy(
        F.col("bp_executive_num").alias("agent_bp_number"),
        F.trunc("first_call_date", "month").alias("call_month"),
        "first_category",
    ).agg(
        F.count_distinct("conversation_id").alias("conversations"),
        F.count(F.lit(1)).alias("category_rows"),
    )
