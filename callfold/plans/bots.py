"""Bot sessions: per-conversation markets, daily rollups and bot-only (contained) sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callfold.config import FactConfig
from callfold.operators.aggregates import representative_value
from callfold.operators.filters import date_window, value_filter

DAILY_ATTRIBUTES = (
    "market_code",
    "channel_type",
    "is_voicebot",
    "is_has_queue",
    "intent_type",
    "category_voicebot_typification",
    "voicebot_category_process",
)


def _inbound_in_window(bot_sessions: DataFrame, cfg: FactConfig) -> DataFrame:
    rows = date_window(bot_sessions, "conversation_start_datetime", cfg.start, cfg.window_end())
    return value_filter(rows, equals={"originating_direction_type": cfg.inbound})


def _bot_channel(c: str = "channel_type"):
    """The messaging channel is reported as the messaging bot; other values are unchanged."""
    return F.when(F.col(c) == F.lit("message"), F.lit("bot_wsp")).otherwise(F.col(c))


def conversation_market(bot_sessions: DataFrame) -> DataFrame:
    """First build: one market per conversation id from every bot row (no date or direction filter).

    The market is one of the id's non-NULL codes (the least); NULL ids form one row.
    """
    return representative_value(bot_sessions, ["conversation_id"], ["market_code"])


def bot_daily_sessions(bot_sessions: DataFrame, cfg: FactConfig) -> DataFrame:
    """Second build: inbound rows in the window, one per (conversation, day), one value per attribute."""
    rows = _inbound_in_window(bot_sessions, cfg).withColumn(
        "call_date", F.to_date(F.col("conversation_start_datetime"))
    )
    return representative_value(rows, ["conversation_id", "call_date"], DAILY_ATTRIBUTES)


def daily_markets(daily: DataFrame) -> DataFrame:
    """Second build: per conversation, the market and how many daily rows it has.

    The second build defines a conversation's lists as if its legs were joined
    to its k daily rows, so every leg appears k times; ``repeat`` carries that
    k so the lists can be expanded after the rollup.
    """
    return daily.where(F.col("conversation_id").isNotNull()).groupBy("conversation_id").agg(
        F.min("market_code").alias("market_code"), F.count(F.lit(1)).alias("repeat")
    )


def first_build_markets(bot_sessions: DataFrame) -> DataFrame:
    """First build: the per-conversation market, with no repetition of legs."""
    return (
        conversation_market(bot_sessions)
        .where(F.col("conversation_id").isNotNull())
        .withColumn("repeat", F.lit(1).cast("bigint"))
    )


def contained_rows(bot_sessions: DataFrame, cfg: FactConfig) -> DataFrame:
    """Inbound voice and messaging sessions in the window whose own flags say bot-only, with all their columns."""
    return value_filter(
        _inbound_in_window(bot_sessions, cfg),
        equals={"is_voicebot": 1, "is_has_queue": 0},
        allow={"channel_type": ("voice", "message")},
    )


def contained_sessions_v1(bot_sessions: DataFrame, cfg: FactConfig) -> DataFrame:
    """First build: raw inbound bot-only sessions in the window on the voice and messaging channels.

    One row per kept input row; messaging is relabelled ``bot_wsp``.
    """
    return contained_rows(bot_sessions, cfg).select(
        "conversation_id",
        F.to_date("conversation_start_datetime").alias("call_date"),
        "market_code",
        _bot_channel().alias("channel_type"),
        F.col("category_voicebot_typification").alias("cat_bot"),
        "intent_type",
        "voicebot_category_process",
        "entity_id",
        "customer_id",
    )


def contained_sessions_v2(daily: DataFrame) -> DataFrame:
    """Second build: daily rollups whose chosen flags say bot-only, on every channel."""
    kept = value_filter(daily, equals={"is_voicebot": 1, "is_has_queue": 0})
    return kept.select(
        "conversation_id",
        "call_date",
        "market_code",
        _bot_channel().alias("channel_type"),
        F.col("category_voicebot_typification").alias("cat_bot"),
    )


def customer_contacts(bot_sessions: DataFrame, cfg: FactConfig) -> DataFrame:
    """Per customer and conversation: ``at``, its first session, and whether the bot handled all of it alone (``contained``)."""
    rows = _inbound_in_window(bot_sessions, cfg).where("conversation_id is not null and customer_id is not null")
    alone = F.coalesce((F.col("is_voicebot") == 1) & (F.col("is_has_queue") == 0), F.lit(False))
    return rows.groupBy("customer_id", "conversation_id").agg(
        F.min("conversation_start_datetime").alias("at"), F.min(alone).alias("contained")
    )


def recontact_rate(bot_sessions: DataFrame, cfg: FactConfig, days: int = 7) -> DataFrame:
    """Per month and containment: how many bot contacts the same customer follows up within `days` days.

    A contact is one customer's conversation, dated by its first session; it is contained if the bot
    handled every session alone. The next later contact is either on the same day or the first one of
    the customer's next active day, so customers are compared day by day and none needs one task for
    all of their contacts.
    """
    contacts = customer_contacts(bot_sessions, cfg).withColumn("day", F.to_date("at"))
    active = contacts.groupBy("customer_id", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    following = F.lead("first").over(Window.partitionBy("customer_id").orderBy("day"))
    active = active.select("customer_id", "day", "last", following.alias("next"))
    soon = F.col("next") <= F.col("at") + F.make_dt_interval(F.lit(days))
    followed = (F.col("last") > F.col("at")) | F.coalesce(soon, F.lit(False))
    return (
        contacts.join(active, ["customer_id", "day"])
        .groupBy(F.trunc("day", "month").alias("month"), "contained")
        .agg(F.count(F.lit(1)).alias("contacts"), F.count_if(followed).alias("followed"))
        .withColumn("followed_share", F.col("followed") / F.col("contacts"))
    )
