"""The contact fact: human conversations, bot-only sessions and tickets in one nested table.

Two builds are supported. They differ on purpose (see the README): the first
("v1") takes a conversation's market from any bot row, keeps raw bot-only
voice rows, appends messaging-bot rows without joining them, attaches
post-call categories before stacking tickets and treats an empty market code
as present. The second ("v2") works from one bot row per conversation and day,
keeps every bot channel, stacks tickets before attaching categories and
treats an empty market code as missing.

Everything composes into one lazy plan; the caller writes it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callfold.config import FactConfig
from callfold.functions.columns import classify, first_present, typed_null
from callfold.operators.joins import attach_rollup, lookup_first_element, reconcile_outer
from callfold.operators.shaping import union_padded
from callfold.plans.bots import (
    bot_daily_sessions,
    contained_sessions_v1,
    contained_sessions_v2,
    daily_markets,
    first_build_markets,
)
from callfold.plans.claims import case_rollup, eligible_claims
from callfold.plans.post_call import post_call_rollup
from callfold.plans.segments import LEG_ATTRIBUTES, agent_segments, enrich_segments, human_conversations
from callfold.schemas import FACT_COLUMNS, skill_lookup_type

HUMAN, NOT_HUMAN, BOTH = "HUMAN", "NOT_HUMAN", "BOTH"
UNIFIED_COLUMNS = (
    "conversation_id",
    "call_date",
    "skill_name",
    "factory_name",
    "market_code",
    "channel_type",
    "cat_bot",
    "is_human",
    "skill_lookup",
)
STRINGS = T.ArrayType(T.StringType(), True)


def unify_contacts(
    human: DataFrame, contained: DataFrame, version: str, categories: DataFrame | None = None
) -> DataFrame:
    """Full join of human conversations and bot-only sessions on the conversation id.

    Each row is labelled HUMAN, NOT_HUMAN or BOTH; the label tests the ids, so
    a human row with a NULL id is NOT_HUMAN. The human date, market and
    message type win over the bot's. In the first build only voice sessions
    are joined and messaging-bot sessions are appended as their own rows.
    With `categories`, one row per conversation id, every contact also gets those of its id.
    """
    h = human.select(
        "conversation_id",
        F.col("call_date").alias("h_call_date"),
        F.col("market_code").alias("h_market_code"),
        "message_type",
        "skill_name",
        "factory_name",
        "skill_lookup",
    )
    if version == "v1":
        joined_bots = contained.where(F.col("channel_type") == F.lit("voice"))
        appended = contained.where(F.col("channel_type") == F.lit("bot_wsp"))
    else:
        joined_bots, appended = contained, None
    b = joined_bots.select(
        "conversation_id",
        F.col("call_date").alias("b_call_date"),
        F.col("market_code").alias("b_market_code"),
        F.col("channel_type").alias("b_channel_type"),
        "cat_bot",
    )
    lookup_type = skill_lookup_type(version)
    joined = reconcile_outer(h, b, "conversation_id", label="is_human", labels=(HUMAN, NOT_HUMAN, BOTH), rollup=categories)
    attached = [c for c in categories.columns if c != "conversation_id"] if categories is not None else []
    unified = joined.select(
        F.col("conversation_id").cast("string").alias("conversation_id"),
        first_present("h_call_date", "b_call_date").alias("call_date"),
        "skill_name",
        "factory_name",
        first_present("h_market_code", "b_market_code").alias("market_code"),
        first_present("message_type", "b_channel_type").alias("channel_type"),
        "cat_bot",
        "is_human",
        F.col("skill_lookup").cast(lookup_type).alias("skill_lookup"),
        *attached,
    )
    if appended is not None:
        bot_rows = appended.select(
            "conversation_id",
            "call_date",
            typed_null(STRINGS).alias("skill_name"),
            typed_null(STRINGS).alias("factory_name"),
            "market_code",
            F.lit("bot_wsp").alias("channel_type"),
            "cat_bot",
            F.lit(NOT_HUMAN).alias("is_human"),
            typed_null(lookup_type).alias("skill_lookup"),
        )
        if categories is not None:
            bot_rows = attach_rollup(bot_rows, categories, "conversation_id")
        unified = unified.unionByName(bot_rows)
    return unified


def _cases_as_contacts(cases: DataFrame, version: str) -> DataFrame:
    return cases.select(
        F.col("conversation_id").cast("string").alias("conversation_id"),
        "call_date",
        "skill_name",
        "factory_name",
        "market_code",
        "channel_type",
        "cat_bot",
        "is_human",
        typed_null(skill_lookup_type(version)).alias("skill_lookup"),
        "cat_pca",
    )


def _pca_columns(pca: DataFrame) -> DataFrame:
    return pca.select(
        "conversation_id",
        F.col("first_category").alias("pca_first_category"),
        "second_category",
        "third_category",
        "all_agents",
    )


def stacked_contacts(unified: DataFrame, cases: DataFrame, version: str) -> DataFrame:
    """Calls, bot sessions and tickets stacked into one contact list (before categories)."""
    calls = unified.withColumn("cat_pca", typed_null("string"))
    return union_padded(calls, _cases_as_contacts(cases, version))


def categorize_contacts(unified: DataFrame, cases: DataFrame, categories: DataFrame, version: str) -> DataFrame:
    """Stack the tickets under calls and bot sessions that already have their post-call categories.

    First build: tickets are stacked without any. Second build: a ticket whose id equals a post-call id
    gets categories too, and its own subtype wins for ``cat_pca``.
    """
    calls = unified.withColumnRenamed("pca_first_category", "cat_pca")
    tickets = _cases_as_contacts(cases, version)
    if version == "v1":
        return union_padded(calls, tickets)
    tickets = attach_rollup(tickets, categories, "conversation_id")
    tickets = tickets.withColumn("cat_pca", F.coalesce("cat_pca", "pca_first_category")).drop("pca_first_category")
    return calls.unionByName(tickets)


def assign_market(contacts: DataFrame, skill_country: DataFrame, version: str, cfg: FactConfig) -> DataFrame:
    """Reporting market ``mercado``: BR for the BR code; else, when the code is missing, the
    upper-cased country of the first queue if one is found; else SSC. Never NULL.

    The first build counts only NULL as missing; the second also an empty code.
    Repeated queue keys in the country table repeat the contact, as a plain join does.
    """
    countries = skill_country.select("sagg", "country")
    joined = lookup_first_element(contacts, countries, "skill_name", "sagg")
    code = F.col("market_code")
    missing = code.isNull() if version == "v1" else (code.isNull() | (code == F.lit("")))
    mercado = classify(
        [
            (code == F.lit(cfg.brazil_market), cfg.brazil_market),
            (missing & F.col("country").isNotNull(), F.upper(F.col("country"))),
        ],
        cfg.other_market,
    )
    return joined.withColumn("mercado", mercado).drop("country")


def backfill_market(contacts: DataFrame) -> DataFrame:
    """A NULL market code takes the reporting market; an empty code stays empty."""
    return contacts.withColumn("market_code", F.coalesce("market_code", "mercado"))


def _calls_and_cases(
    sources: dict[str, DataFrame],
    cfg: FactConfig,
    version: str,
    first_leg_only: bool = False,
    categories: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    legs = agent_segments(sources["segments"], cfg, by_conversation=True)
    if first_leg_only:
        # Queue attributes repeat legs at most; they decide neither the first queue nor the contacts.
        legs = legs.withColumns({name: typed_null("string") for name in LEG_ATTRIBUTES})
    else:
        legs = enrich_segments(legs, sources["skill_dim"], cfg)
    bots = sources["bot_sessions"]
    if version == "v1":
        markets = first_build_markets(bots)
        contained = contained_sessions_v1(bots, cfg)
    else:
        daily = bot_daily_sessions(bots, cfg)
        markets = daily_markets(daily)
        contained = contained_sessions_v2(daily)
    human = human_conversations(legs, markets, version, first_leg_only)
    cases = case_rollup(eligible_claims(sources["claims"], cfg, version), cfg)
    return unify_contacts(human, contained, version, categories), cases


def contact_fact(sources: dict[str, DataFrame], cfg: FactConfig, version: str) -> DataFrame:
    """The whole contact-fact build for one version, as one lazy plan."""
    cfg = cfg.pinned()
    categories = _pca_columns(post_call_rollup(sources["post_call"], cfg))
    unified, cases = _calls_and_cases(sources, cfg, version, categories=categories)
    categorized = categorize_contacts(unified, cases, categories, version)
    marketed = assign_market(categorized, sources["skill_country"], version, cfg)
    return backfill_market(marketed).select(*FACT_COLUMNS[version])


def contact_list(sources: dict[str, DataFrame], cfg: FactConfig, version: str) -> DataFrame:
    """The fact's rows with only their id, date, channel, handling label and reporting market.

    For counting contacts: it builds no leg or agent lists, since the market needs the first queue
    alone and categories (at most one row per id) never add or drop a contact.
    """
    cfg = cfg.pinned()
    unified, cases = _calls_and_cases(sources, cfg, version, first_leg_only=True)
    marketed = assign_market(stacked_contacts(unified, cases, version), sources["skill_country"], version, cfg)
    return marketed.select("conversation_id", "call_date", "channel_type", "is_human", "mercado")


def longest_queues(legs: DataFrame, markets: DataFrame) -> DataFrame:
    """Per conversation with an id: the queue of its longest leg (ties: the first name) and its bot market code."""
    longest = F.min(F.struct(F.bitwise_not(F.col("aht")).alias("longest"), "skill_name"))
    rolled = legs.where(F.col("conversation_id").isNotNull()).groupBy("conversation_id").agg(longest.alias("leg"))
    rolled = rolled.select("conversation_id", F.col("leg.skill_name").alias("skill_name"))
    return attach_rollup(rolled, markets.select("conversation_id", "market_code"), "conversation_id")


def with_reporting_market(contacts: DataFrame, skill_country: DataFrame, cfg: FactConfig) -> DataFrame:
    """`assign_market` of the first build for contacts that name a single queue."""
    listed = contacts.withColumn("skill_name", F.array("skill_name"))
    return assign_market(listed, skill_country, "v1", cfg).withColumn("skill_name", F.col("skill_name")[0])
