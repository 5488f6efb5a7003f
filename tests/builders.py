"""Small hand-built source frames for edge-case tests.

Every row starts from values that pass all filters; a test overrides only the
columns it is about. All values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from callfold.config import FactConfig
from callfold.schemas import BOT_SESSIONS, CLAIMS, POST_CALL, SEGMENTS, SKILL_COUNTRY, SKILL_DIM, VOLUME_FACTS

CFG = FactConfig(start=dt.date(2024, 1, 1), as_of=dt.date(2024, 1, 25))
DAY = dt.date(2024, 1, 10)
NOON = dt.datetime(2024, 1, 10, 12, 0, 0)

SEGMENT_DEFAULTS = {
    "conversation_id": "c1",
    "conversation_date": DAY,
    "queue_name": "Q1",
    "factory_name": "Konecta",
    "talk_time_second": 100,
    "held_time_second": 0,
    "message_type": None,
    "agent_bp_number": 7,
    "originating_direction_type": "inbound",
}
BOT_DEFAULTS = {
    "conversation_id": "b1",
    "conversation_start_datetime": NOON,
    "market_code": "BR",
    "channel_type": "voice",
    "is_voicebot": 1,
    "is_has_queue": 0,
    "originating_direction_type": "inbound",
    "intent_type": "intent",
    "category_voicebot_typification": "cat",
    "voicebot_category_process": "proc",
    "entity_id": "e",
    "customer_id": "u",
}
CLAIM_DEFAULTS = {
    "ticket_id": "900",
    "created_dt": NOON,
    "solved_dt": NOON + dt.timedelta(seconds=60),
    "agent_group_name": "Reembolsos BR",
    "factory_name": "Konecta",
    "language_name": "PT-BR",
    "contact_form_name": "Web",
    "agent_name": "agent",
    "subject_desc": "refund",
    "tag_list": "ok",
    "claim_ai_typification": "T",
    "claim_ai_subtypification": "S",
}
POST_CALL_DEFAULTS = {
    "conversation_id": "c1",
    "conversation_id_original": "c1_7",
    "load_datetime": NOON,
    "first_category": "A",
    "second_category": "B",
    "third_category": "C",
}
SKILL_DIM_DEFAULTS = {f.name: "x" for f in SKILL_DIM.fields} | {"Nombre_de_Cola": "Q1"}
SKILL_COUNTRY_DEFAULTS = {"sagg": "Q1", "country": "cl"}
VOLUME_DEFAULTS = {"contact_key": "k", "canal": "voz", "factor": 1, "call_date": dt.date(2025, 3, 1)}


def frame(spark: SparkSession, schema, defaults: dict, *rows: dict) -> DataFrame:
    data = [tuple({**defaults, **r}[f.name] for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def segments(spark, *rows):
    return frame(spark, SEGMENTS, SEGMENT_DEFAULTS, *rows)


def bot_sessions(spark, *rows):
    return frame(spark, BOT_SESSIONS, BOT_DEFAULTS, *rows)


def claims(spark, *rows):
    return frame(spark, CLAIMS, CLAIM_DEFAULTS, *rows)


def post_call(spark, *rows):
    return frame(spark, POST_CALL, POST_CALL_DEFAULTS, *rows)


def skill_dim(spark, *rows):
    return frame(spark, SKILL_DIM, SKILL_DIM_DEFAULTS, *rows)


def skill_country(spark, *rows):
    return frame(spark, SKILL_COUNTRY, SKILL_COUNTRY_DEFAULTS, *rows)


def volume_facts(spark, *rows):
    return frame(spark, VOLUME_FACTS, VOLUME_DEFAULTS, *rows)


def sources(spark, segs=(), bots=(), tickets=(), calls=(), dims=(), countries=()) -> dict[str, DataFrame]:
    """A full source set; empty lists give empty tables."""
    return {
        "segments": segments(spark, *segs),
        "bot_sessions": bot_sessions(spark, *bots),
        "claims": claims(spark, *tickets),
        "post_call": post_call(spark, *calls),
        "skill_dim": skill_dim(spark, *dims),
        "skill_country": skill_country(spark, *countries),
    }
