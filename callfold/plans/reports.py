"""Reports and data-quality checks over the sources and the contact fact.

All are grouped aggregates that Spark combines partially on the map side, so
a hot queue or a repeated id costs one partial row per task, not a hot task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfold.config import FactConfig
from callfold.functions.columns import classify, classify_like, trim_space
from callfold.operators.aggregates import weighted_total
from callfold.operators.filters import calendar_filter, calendar_range, date_window, exclude_like, value_filter
from callfold.operators.shaping import limit_rows, sort_rows, union_padded
from callfold.schemas import DATING_COLUMNS, QUEUE_ATTRIBUTES


def channel_volume(volume_facts: DataFrame, year: int = 2025, n: int = 10) -> DataFrame:
    """Per channel in one year: record count and weighted volume (a NULL weight counts as one).

    At most `n` channels, the first `n` by channel name (NULL first), so the
    choice is repeatable.
    """
    rows = calendar_filter(volume_facts, "call_date", [year])
    totals = rows.groupBy("canal").agg(
        F.count(F.lit(1)).alias("total_registros"), weighted_total("factor").cast("bigint").alias("volumen_total")
    )
    return limit_rows(totals, n, order_by=[F.col("canal").asc_nulls_first()])


def load_audit(df: DataFrame, column: str, year: int = 2026, month: int = 2) -> DataFrame:
    """Total rows and rows dated in one calendar month, in one scan."""
    in_month = calendar_range(df, column, [year], month)
    return df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(in_month).alias("month_rows"))


def source_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per source table with its row count (repeats and NULLs included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("total_rows")).select(F.lit(name).alias("table_name"), "total_rows") for name, df in tables.items()]
    return union_padded(*parts)


def source_monthly_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per calendar month of each dated source; undated rows form one row with NULL year and month."""
    parts = []
    for name, df in tables.items():
        dating = F.col(DATING_COLUMNS[name])
        counts = df.groupBy(F.year(dating).alias("year"), F.month(dating).alias("month")).agg(
            F.count(F.lit(1)).alias("n")
        )
        parts.append(counts.select(F.lit(name).alias("table_name"), "year", "month", "n"))
    return union_padded(*parts)


def _contained(is_voicebot: str = "is_voicebot", is_has_queue: str = "is_has_queue"):
    return (F.col(is_voicebot) == F.lit(1)) & (F.col(is_has_queue) == F.lit(0))


def bot_containment_daily(bot_sessions: DataFrame, cfg: FactConfig) -> DataFrame:
    """Per day: inbound bot rows in the window, those the bot handled alone, and their distinct ids."""
    rows = date_window(bot_sessions, "conversation_start_datetime", cfg.start, cfg.window_end())
    rows = value_filter(rows, equals={"originating_direction_type": cfg.inbound})
    contained = F.coalesce(_contained(), F.lit(False))
    return rows.groupBy(F.to_date("conversation_start_datetime").alias("call_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(contained).alias("contained"),
        F.count_distinct(F.when(contained, F.col("conversation_id"))).alias("contained_conversations"),
    )


def queue_handle_time_daily(legs: DataFrame) -> DataFrame:
    """Per day and queue (untrimmed): kept legs, total handle time and distinct agents."""
    return legs.groupBy("call_date", "skill_name").agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum("aht").alias("total_aht"),
        F.count_distinct("bp_executive_num").alias("agents"),
    )


def unmatched_queues(unmatched: DataFrame) -> DataFrame:
    """Queue names of legs with no queue-dimension row, with leg and conversation counts."""
    return unmatched.groupBy("skill_name").agg(
        F.count(F.lit(1)).alias("legs"), F.count_distinct("conversation_id").alias("conversations")
    )


def queue_profile(segments: DataFrame, cfg: FactConfig) -> DataFrame:
    """Inbound leg counts since the start date per queue and vendor, with vendor family and language.

    Both labels come from ordered, case-sensitive LIKE rules on the queue name
    and are derived after the count, once per group.
    """
    rows = date_window(segments, "conversation_date", cfg.start, None)
    rows = value_filter(rows, equals={"originating_direction_type": cfg.inbound})
    for pattern in cfg.profile_excluded_like:
        rows = exclude_like(rows, "queue_name", pattern)
    rows = rows.where(~F.col("queue_name").isin(list(cfg.profile_excluded_queues)))
    counts = rows.groupBy("queue_name", "factory_name").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "queue_name",
        classify_like("queue_name", cfg.vendor_rules, cfg.unknown_label).alias("fabrica"),
        "factory_name",
        classify_like("queue_name", cfg.language_rules, cfg.unknown_label).alias("idioma"),
        "n",
    )


def queue_zones(profile: DataFrame, cfg: FactConfig) -> DataFrame:
    """Busy queues of the profile with their reporting zone, largest first."""
    busy = profile.where(F.col("n") >= F.lit(cfg.busy_queue_rows))
    zone = classify([(F.col("idioma") == F.lit(cfg.brazil_language), cfg.brazil_market)], cfg.other_market)
    return sort_rows(busy.withColumn("zona", zone), [F.col("n").desc()])


def skill_country_conflicts(skill_country: DataFrame) -> DataFrame:
    """Queue keys that occur more than once in the queue-country table."""
    grouped = skill_country.where(F.col("sagg").isNotNull()).groupBy("sagg").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("country").alias("n_countries")
    )
    return grouped.where(F.col("n_rows") > 1)


def skill_dim_conflicts(skill_dim: DataFrame) -> DataFrame:
    """Trimmed queue keys carrying more than one distinct attribute row (NULL equals NULL)."""
    keyed = skill_dim.select(trim_space(F.col("Nombre_de_Cola")).alias("queue_key"), F.struct(*QUEUE_ATTRIBUTES).alias("attrs"))
    grouped = keyed.where(F.col("queue_key").isNotNull()).groupBy("queue_key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("attrs").alias("n_variants")
    )
    return grouped.where(F.col("n_variants") > 1)


def bot_market_conflicts(bot_sessions: DataFrame) -> DataFrame:
    """Conversation ids whose bot rows carry two or more distinct market codes (compared exactly)."""
    grouped = bot_sessions.where(F.col("conversation_id").isNotNull()).groupBy("conversation_id").agg(
        F.array_sort(F.collect_set("market_code")).alias("markets"), F.count(F.lit(1)).alias("n_rows")
    )
    return grouped.where(F.size("markets") >= 2)


def fact_daily_volume(fact: DataFrame) -> DataFrame:
    """Contact counts per day, channel, handling label and reporting market."""
    return fact.groupBy("call_date", "channel_type", "is_human", "mercado").agg(F.count(F.lit(1)).alias("contacts"))


def fact_version_diff(fact_v1: DataFrame, fact_v2: DataFrame) -> DataFrame:
    """Conversation ids (NULL as one id) whose row counts differ between two facts.

    Both facts are tagged and stacked, then counted in one grouped aggregate,
    so no join is needed and each side is pre-counted on the map side.
    """
    tagged = fact_v1.select("conversation_id", F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        fact_v2.select("conversation_id", F.lit(0).alias("a"), F.lit(1).alias("b"))
    )
    counts = tagged.groupBy("conversation_id").agg(
        F.sum("a").cast("bigint").alias("v1_rows"), F.sum("b").cast("bigint").alias("v2_rows")
    )
    return counts.where(F.col("v1_rows") != F.col("v2_rows"))


def post_call_orphans(post_call: DataFrame, contact_ids: DataFrame, cfg: FactConfig) -> DataFrame:
    """Post-call conversations whose id is none of `contact_ids` (repeats allowed), with their agent rows."""
    rows = date_window(post_call, "load_datetime", cfg.start, cfg.window_end())
    counts = rows.where(F.col("conversation_id").isNotNull()).groupBy("conversation_id")
    ids = contact_ids.select("conversation_id").distinct()
    return counts.agg(F.count(F.lit(1)).alias("agents")).join(ids, "conversation_id", "left_anti")

