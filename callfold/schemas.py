"""Declared schemas of the contact-centre sources and of the contact fact."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SEGMENTS = _schema(
    ("conversation_id", S),
    ("conversation_date", D),
    ("queue_name", S),
    ("factory_name", S),
    ("talk_time_second", L),
    ("held_time_second", L),
    ("message_type", S),
    ("agent_bp_number", L),
    ("originating_direction_type", S),
)

BOT_SESSIONS = _schema(
    ("conversation_id", S),
    ("conversation_start_datetime", TS),
    ("market_code", S),
    ("channel_type", S),
    ("is_voicebot", L),
    ("is_has_queue", L),
    ("originating_direction_type", S),
    ("intent_type", S),
    ("category_voicebot_typification", S),
    ("voicebot_category_process", S),
    ("entity_id", S),
    ("customer_id", S),
)

CLAIMS = _schema(
    ("ticket_id", S),
    ("created_dt", TS),
    ("solved_dt", TS),
    ("agent_group_name", S),
    ("factory_name", S),
    ("language_name", S),
    ("contact_form_name", S),
    ("agent_name", S),
    ("subject_desc", S),
    ("tag_list", S),
    ("claim_ai_typification", S),
    ("claim_ai_subtypification", S),
)

POST_CALL = _schema(
    ("conversation_id", S),
    ("conversation_id_original", S),
    ("load_datetime", TS),
    ("first_category", S),
    ("second_category", S),
    ("third_category", S),
)

# The eleven queue attributes, in the order the enrichment appends them.
QUEUE_ATTRIBUTES = (
    "Canal_de_Atencion",
    "Departamento_SAG",
    "Division",
    "Fabrica",
    "ID_Cola",
    "Cola_con_Demanda",
    "Jefatura",
    "SubGerente",
    "Gerencia",
    "Script",
    "ID_Script",
)

SKILL_DIM = _schema(("Nombre_de_Cola", S), *[(a, S) for a in QUEUE_ATTRIBUTES])

SKILL_COUNTRY = _schema(("sagg", S), ("country", S))

VOLUME_FACTS = _schema(("contact_key", S), ("canal", S), ("factor", L), ("call_date", D))

CATALOG_TABLES = _schema(
    ("id", L),
    ("short_name", S),
    ("project_id", S),
    ("dataset_id", S),
    ("table_id", S),
    ("description", S),
    ("tags_csv", S),
    ("created_at", TS),
)

SAVED_QUERIES = _schema(
    ("id", L),
    ("name", S),
    ("description", S),
    ("sql_query", S),
    ("tags_csv", S),
    ("created_at", TS),
)

TIMED_LEGS = _schema(
    ("conversation_id", S),
    ("leg_start_datetime", TS),
    ("leg_end_datetime", TS),
    ("queue_name", S),
    ("agent_bp_number", L),
    ("originating_direction_type", S),
)

SOURCES: dict[str, T.StructType] = {
    "segments": SEGMENTS,
    "bot_sessions": BOT_SESSIONS,
    "claims": CLAIMS,
    "post_call": POST_CALL,
    "skill_dim": SKILL_DIM,
    "skill_country": SKILL_COUNTRY,
    "volume_facts": VOLUME_FACTS,
    "catalog_tables": CATALOG_TABLES,
    "saved_queries": SAVED_QUERIES,
    "timed_legs": TIMED_LEGS,
    # Rows that arrived after the table of the same name was loaded.
    "late_segments": SEGMENTS,
    "late_bot_sessions": BOT_SESSIONS,
    "late_claims": CLAIMS,
    "late_post_call": POST_CALL,
}

# The seven contact-centre sources the fact and the load checks read.
CONTACT_SOURCES = (
    "segments",
    "bot_sessions",
    "claims",
    "post_call",
    "skill_dim",
    "skill_country",
    "volume_facts",
)

# Dating column of each growing source, for monthly load checks.
DATING_COLUMNS = {
    "segments": "conversation_date",
    "bot_sessions": "conversation_start_datetime",
    "claims": "created_dt",
    "post_call": "load_datetime",
    "volume_facts": "call_date",
}

AGENT = T.StructType(
    [
        T.StructField("agent_id", S),
        T.StructField("first_category", S),
        T.StructField("second_category", S),
        T.StructField("third_category", S),
    ]
)
ALL_AGENTS = T.ArrayType(AGENT, True)

_LOOKUP_TAIL = [
    "Canal_de_Atencion",
    "Departamento_SAG",
    "Division",
    "Fabrica_dic",
    "ID_Cola",
    "Cola_con_Demanda",
    "Jefatura",
    "SubGerente",
    "Gerencia",
    "Script",
    "ID_Script",
]
SKILL_LOOKUP_FIELDS = ("skill_name", "bp_executive_num", "aht", *_LOOKUP_TAIL)


def skill_lookup_type(version: str) -> T.ArrayType:
    """Element type of `skill_lookup`: source types in v1; text, with a double handle time, in v2."""
    if version == "v1":
        bp, aht = L, L
    else:
        bp, aht = S, T.DoubleType()
    fields = [T.StructField("skill_name", S), T.StructField("bp_executive_num", bp), T.StructField("aht", aht)]
    fields += [T.StructField(n, S) for n in _LOOKUP_TAIL]
    return T.ArrayType(T.StructType(fields), True)


FACT_COLUMNS = {
    "v1": (
        "conversation_id",
        "call_date",
        "skill_name",
        "factory_name",
        "market_code",
        "channel_type",
        "cat_bot",
        "is_human",
        "skill_lookup",
        "cat_pca",
        "second_category",
        "third_category",
        "all_agents",
        "mercado",
    ),
    "v2": (
        "conversation_id",
        "call_date",
        "skill_name",
        "factory_name",
        "channel_type",
        "cat_bot",
        "is_human",
        "skill_lookup",
        "second_category",
        "third_category",
        "all_agents",
        "cat_pca",
        "mercado",
        "market_code",
    ),
}
