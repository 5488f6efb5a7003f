"""Agent legs: filtering, queue attributes and the per-conversation rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfold.config import FactConfig
from callfold.functions.columns import empty_to_null, null_safe_sum, trim_space
from callfold.operators.aggregates import dedup_rows, field_of, first_record, payload_of, sorted_records
from callfold.operators.filters import date_window, exclude_regex, value_filter
from callfold.schemas import QUEUE_ATTRIBUTES, SKILL_LOOKUP_FIELDS

LEG_COLUMNS = ("conversation_id", "call_date", "skill_name", "factory_name", "aht", "message_type", "bp_executive_num")
# Queue attributes as they appear on an enriched leg (the vendor attribute is renamed).
LEG_ATTRIBUTES = tuple("Fabrica_dic" if a == "Fabrica" else a for a in QUEUE_ATTRIBUTES)


def kept_legs(segments: DataFrame, cfg: FactConfig) -> DataFrame:
    """Inbound legs in the window from allowed vendors, with a talk time and a non-cargo queue."""
    legs = date_window(segments, "conversation_date", cfg.start, cfg.window_end())
    legs = value_filter(
        legs,
        equals={"originating_direction_type": cfg.inbound},
        allow={"factory_name": cfg.vendors},
        not_null=("talk_time_second",),
    )
    legs = exclude_regex(legs, "queue_name", cfg.excluded_queue_regex, upper=True)
    return legs.select(
        F.col("conversation_id"),
        F.col("conversation_date").alias("call_date"),
        F.col("queue_name").alias("skill_name"),
        F.col("factory_name"),
        null_safe_sum("talk_time_second", "held_time_second").alias("aht"),
        F.col("message_type"),
        F.col("agent_bp_number").alias("bp_executive_num"),
    )


def agent_segments(segments: DataFrame, cfg: FactConfig, by_conversation: bool = False) -> DataFrame:
    """The distinct kept legs.

    Handle time is talk plus held time (NULL counting as zero), so legs with equal
    handle time but a different talk/held split merge into one. Ask for them `by_conversation`
    where a rollup per conversation follows: equal legs share a conversation, so one shuffle then
    serves both. Otherwise repeats are removed before the shuffle too, and legs without an id are spread.
    """
    legs = kept_legs(segments, cfg)
    return dedup_rows(legs.repartition("conversation_id") if by_conversation else legs)


def queue_dimension(skill_dim: DataFrame) -> DataFrame:
    """Distinct (trimmed queue key, attributes) rows of the queue dimension.

    Identical dimension rows collapse here, on the small side, so the join
    with distinct legs already yields distinct rows and the large side needs
    no second deduplication.
    """
    attrs = [F.col(a).alias(b) for a, b in zip(QUEUE_ATTRIBUTES, LEG_ATTRIBUTES)]
    keyed = skill_dim.select(trim_space(F.col("Nombre_de_Cola")).alias("__queue_key"), *attrs)
    return keyed.where(F.col("__queue_key").isNotNull()).distinct()


def enrich_segments(legs: DataFrame, skill_dim: DataFrame, cfg: FactConfig) -> DataFrame:
    """Attach the eleven queue attributes by trimmed, case-sensitive queue name.

    Unmatched legs get NULL attributes; dimension rows that differ in any
    attribute each give a row. The leg keeps its untrimmed queue name.
    """
    dim = queue_dimension(skill_dim)
    joined = legs.join(dim, trim_space(legs["skill_name"]) == dim["__queue_key"], "left")
    return joined.select(*LEG_COLUMNS, *LEG_ATTRIBUTES)


def unmatched_legs(legs: DataFrame, skill_dim: DataFrame, cfg: FactConfig) -> DataFrame:
    """Legs whose trimmed queue name has no row in the queue dimension."""
    keys = skill_dim.select(trim_space(F.col("Nombre_de_Cola")).alias("__queue_key")).where(
        F.col("__queue_key").isNotNull()
    )
    keys = keys.distinct()
    return legs.join(keys, trim_space(legs["skill_name"]) == keys["__queue_key"], "left_anti")


def _leg_records(collect=sorted_records):
    """Sorted per-conversation leg records: handle time descending, then every other field ascending."""
    descending = F.bitwise_not(F.col("aht"))  # without overflow
    # Records sort by their fields in this order, so no field is stored a second time as a key.
    fields = ("skill_name", "factory_name", "bp_executive_num", *LEG_ATTRIBUTES, "aht")
    return collect([descending], {n: F.col(n) for n in fields})


def human_conversations(
    enriched: DataFrame, markets: DataFrame, version: str, first_leg_only: bool = False
) -> DataFrame:
    """One row per conversation of enriched legs.

    Columns: conversation_id, call_date, message_type, market_code, the aligned
    lists skill_name, factory_name, aht_by_skill and skill_lookup (longest
    handle time first), and the sorted distinct agent numbers.

    `markets` holds one row per conversation id with ``market_code`` and
    ``repeat`` (how many times every list element appears: the number of
    daily bot rows in the second build, 1 in the first). Legs are
    rolled up first and joined to the one-row-per-id market table afterwards,
    instead of multiplying legs before the rollup. With `first_leg_only` the
    aligned lists hold just their first leg, for reports that need no more.
    """
    rolled = enriched.groupBy("conversation_id").agg(
        F.min("call_date").alias("call_date"),
        F.min("message_type").alias("message_type"),
        _leg_records(first_record if first_leg_only else sorted_records).alias("__legs"),
        empty_to_null(F.array_sort(F.collect_set("bp_executive_num"))).alias("bp_executive_num"),
    )
    with_market = rolled.join(markets, "conversation_id", "left")
    repeat = F.coalesce(F.col("repeat"), F.lit(1)).cast("int")
    repeated = F.when(repeat > 1, F.flatten(F.transform(F.col("__legs"), lambda r: F.array_repeat(r, repeat)))).otherwise(
        F.col("__legs")
    )
    casts = {} if version == "v1" else {n: ("double" if n == "aht" else "string") for n in SKILL_LOOKUP_FIELDS}
    legs = F.col("__legs")
    return with_market.withColumn("__legs", repeated).select(
        "conversation_id",
        "call_date",
        "message_type",
        "market_code",
        field_of(legs, "skill_name").alias("skill_name"),
        field_of(legs, "factory_name").alias("factory_name"),
        field_of(legs, "aht").alias("aht_by_skill"),
        payload_of(legs, SKILL_LOOKUP_FIELDS, casts).alias("skill_lookup"),
        "bp_executive_num",
    )
