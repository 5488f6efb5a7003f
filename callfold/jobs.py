"""Runnable jobs: each reads the source tables under `root` and returns its result as a DataFrame.

`root` is a folder holding one Parquet table per source (``<root>/<name>.parquet``).
Jobs that persist something (samples, stored query results, stream state)
write under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callfold.config import DEFAULT_CONFIG, FactConfig
from callfold.operators.shaping import preview_ends, union_padded
from callfold.plans import bots, catalog, claims, contacts, forecast, handle_times, journeys, post_call, queue_names, reports, routing, segments, tag_sets, transfer_flow, upkeep
from callfold.schemas import BOT_SESSIONS, CONTACT_SOURCES, DATING_COLUMNS
from callfold.sources.landing import conform_types as conform_to_landing
from callfold.sources.landing import serialize_nested as nested_to_text
from callfold.sources.sinks import query_to_table as store_query_result
from callfold.sources.sinks import publish_table, read_published, rewrite_table, sample_ingest
from callfold.sources.tables import load_sources, scan_table, table_path
from callfold.streaming import contained_sessions
from callfold.streaming.load_audit import read_running_counts, start_load_audit_stream

FACT_SOURCES = ("segments", "skill_dim", "bot_sessions", "claims", "post_call", "skill_country")

# Example descriptor of the bot-session table in warehouse type names, for landing-type casts.
BOT_SESSIONS_DESCRIPTOR = [
    {"name": "conversation_start_datetime", "type": "datetime"},
    {"name": "is_voicebot", "type": "Bool"},
    {"name": "is_has_queue", "type": "float64"},
    {"name": "customer_id", "type": "GEOGRAPHY"},
    *[
        {"name": f.name, "type": "STRING"}
        for f in BOT_SESSIONS.fields
        if f.name not in {"conversation_start_datetime", "is_voicebot", "is_has_queue", "customer_id"}
    ],
]

# Tags a reporting user picks in the catalog filter example.
REPORTING_TAGS = ("reporting", "kpi")

# A user's ad-hoc query over the registered sources: queue volumes with the message types seen.
QUEUE_VOLUME_SQL = """
SELECT queue_name,
       factory_name,
       COUNT(*) AS legs,
       SUM(talk_time_second) AS talk_seconds,
       array_sort(collect_set(message_type)) AS message_types
FROM segments
GROUP BY queue_name, factory_name
"""


def _cfg(cfg: FactConfig | None) -> FactConfig:
    return (cfg or DEFAULT_CONFIG).pinned()


# --- agent legs -------------------------------------------------------------------------


def segments_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every agent leg with the declared columns and types, after checking the file schema."""
    return scan_table(spark, root, "segments")


def agent_segments(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Inbound legs in the window from the allowed vendors, with handle time; repeats removed."""
    return segments.agent_segments(scan_table(spark, root, "segments"), _cfg(cfg))


def enrich_segments(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Kept legs with the queue dimension's eleven attributes, matched on trimmed queue names."""
    cfg = _cfg(cfg)
    legs = segments.agent_segments(scan_table(spark, root, "segments"), cfg)
    return segments.enrich_segments(legs, scan_table(spark, root, "skill_dim"), cfg)


def unmatched_queues(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Queues of kept legs that the queue dimension lacks, with leg and conversation counts."""
    cfg = _cfg(cfg)
    legs = segments.agent_segments(scan_table(spark, root, "segments"), cfg)
    return reports.unmatched_queues(segments.unmatched_legs(legs, scan_table(spark, root, "skill_dim"), cfg))


def queue_handle_time_daily(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Per day and queue: kept legs, total handle time and distinct agents."""
    return reports.queue_handle_time_daily(segments.agent_segments(scan_table(spark, root, "segments"), _cfg(cfg)))


def queue_name_suggestions(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """For every queue that the queue dimension lacks, the most similar name that it has."""
    return queue_names.suggestions(unmatched_queues(spark, root, cfg), scan_table(spark, root, "skill_dim"))


def handle_time_percentiles(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Typical and extreme handle times per queue and month, from summaries stored per queue and day.

    The summaries are stored as table ``queue_handle_times``.
    """
    summaries = publish_table(handle_times.daily_summaries(agent_segments(spark, root, cfg)), "queue_handle_times")
    return handle_times.monthly_percentiles(read_published(spark, summaries))


def queue_volume_forecast(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Each queue's daily legs forecast four weeks ahead, beside what happened and last week's number.

    Legs per queue and day are stored as table ``queue_daily_legs``, from which the forecast is made.
    """
    daily = publish_table(forecast.daily_legs(agent_segments(spark, root, cfg)), "queue_daily_legs")
    return forecast.volume_forecast(read_published(spark, daily))


def queue_profile(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Inbound legs per queue and vendor since the start date, with vendor family and language."""
    return reports.queue_profile(scan_table(spark, root, "segments"), _cfg(cfg))


def queue_zones(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Busy queues of the queue profile with their reporting zone, largest first."""
    cfg = _cfg(cfg)
    return reports.queue_zones(reports.queue_profile(scan_table(spark, root, "segments"), cfg), cfg)


def _human(
    spark: SparkSession, root: str, cfg: FactConfig, version: str, bot_rows: DataFrame | None = None
) -> DataFrame:
    legs = segments.agent_segments(scan_table(spark, root, "segments"), cfg, by_conversation=True)
    enriched = segments.enrich_segments(legs, scan_table(spark, root, "skill_dim"), cfg)
    if bot_rows is None:
        bot_rows = scan_table(spark, root, "bot_sessions")
    if version == "v1":
        markets = bots.first_build_markets(bot_rows)
    else:
        markets = bots.daily_markets(bots.bot_daily_sessions(bot_rows, cfg))
    return segments.human_conversations(enriched, markets, version)


def human_conversations_v1(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """First build: one row per conversation of kept legs, lists longest first, market from any bot row."""
    return _human(spark, root, _cfg(cfg), "v1")


def human_conversations_v2(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Second build: one row per conversation, market from daily bot rows, queue details as text."""
    return _human(spark, root, _cfg(cfg), "v2")


# --- bot sessions -----------------------------------------------------------------------


def conversation_market_v1(spark: SparkSession, root: str) -> DataFrame:
    """First build: one market code per conversation from all bot rows."""
    return bots.conversation_market(scan_table(spark, root, "bot_sessions"))


def bot_daily_sessions_v2(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Second build: inbound bot rows in the window reduced to one per conversation and day."""
    return bots.bot_daily_sessions(scan_table(spark, root, "bot_sessions"), _cfg(cfg))


def contained_sessions_v1(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """First build: raw inbound voice and messaging bot sessions handled wholly by the bot."""
    return bots.contained_sessions_v1(scan_table(spark, root, "bot_sessions"), _cfg(cfg))


def contained_sessions_v2(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Second build: daily bot rollups whose flags say bot-only, on every channel."""
    return bots.contained_sessions_v2(bots.bot_daily_sessions(scan_table(spark, root, "bot_sessions"), _cfg(cfg)))


def bot_containment_daily(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Per day: inbound bot rows, those contained by the bot, and their distinct conversations."""
    return reports.bot_containment_daily(scan_table(spark, root, "bot_sessions"), _cfg(cfg))


def bot_market_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Conversations whose bot rows disagree on the market code."""
    return reports.bot_market_conflicts(scan_table(spark, root, "bot_sessions"))


def load_audit(spark: SparkSession, root: str, year: int = 2026, month: int = 2) -> DataFrame:
    """Load-completeness check of the bot sessions: all rows and rows in one calendar month."""
    return reports.load_audit(scan_table(spark, root, "bot_sessions"), "conversation_start_datetime", year, month)


def load_audit_stream(spark: SparkSession, root: str, year: int = 2026, month: int = 2) -> DataFrame:
    """Run the streaming load audit over the bot-session files until caught up; return the published counts."""
    query, locations = start_load_audit_stream(
        spark, table_path(root, "bot_sessions"), BOT_SESSIONS, "conversation_start_datetime", year, month
    )
    query.awaitTermination()
    return read_running_counts(spark, locations.table)


# --- tickets ----------------------------------------------------------------------------


def eligible_claims_v1(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """First build: ticket records of 2024-2026 that pass the business rules, with their market."""
    return claims.eligible_claims(scan_table(spark, root, "claims"), _cfg(cfg), "v1")


def eligible_claims_v2(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Second build: ticket records from the start date on that pass the business rules."""
    return claims.eligible_claims(scan_table(spark, root, "claims"), _cfg(cfg), "v2")


def case_rollup_v1(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """First build: one contact row per eligible ticket."""
    cfg = _cfg(cfg)
    return claims.case_rollup(claims.eligible_claims(scan_table(spark, root, "claims"), cfg, "v1"), cfg)


def case_rollup_v2(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Second build: one contact row per eligible ticket."""
    cfg = _cfg(cfg)
    return claims.case_rollup(claims.eligible_claims(scan_table(spark, root, "claims"), cfg, "v2"), cfg)


def ticket_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Every ticket's first and last record time, record count and latest non-NULL attributes."""
    return claims.ticket_latest_state(scan_table(spark, root, "claims"))


def ticket_reopen_rate(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Tickets, solved tickets and reopened tickets per support group and month of first record."""
    return claims.ticket_reopen_rate(scan_table(spark, root, "claims"), _cfg(cfg))


# --- post-call categories ---------------------------------------------------------------


def post_call_rollup(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Per conversation, the agents' post-call categories in agent order and the first agent's three."""
    return post_call.post_call_rollup(scan_table(spark, root, "post_call"), _cfg(cfg))


def agent_category_mix(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Post-call first categories per agent and call month, matched to the agent's kept legs."""
    cfg = _cfg(cfg)
    legs = segments.agent_segments(scan_table(spark, root, "segments"), cfg)
    return post_call.agent_category_mix(scan_table(spark, root, "post_call"), legs, cfg)


def serialize_nested(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """The post-call rollup with its agent list as JSON text, ready for a flat table."""
    return nested_to_text(post_call_rollup(spark, root, cfg), ["all_agents"])


# --- contact fact -----------------------------------------------------------------------


def _fact(spark: SparkSession, root: str, cfg: FactConfig, version: str) -> DataFrame:
    return contacts.contact_fact(load_sources(spark, root, FACT_SOURCES), cfg, version)


def contact_fact_v1(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """The first-build contact fact: calls, bot-only sessions and tickets with categories and market."""
    return _fact(spark, root, _cfg(cfg), "v1")


def contact_fact_v2(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """The second-build contact fact."""
    return _fact(spark, root, _cfg(cfg), "v2")


def contact_fact_monthly_rebuild(spark: SparkSession, root: str, cfg: FactConfig | None = None, version: str = "v2") -> DataFrame:
    """Store the contact fact by month, take in the rows that arrived late, and return the stored fact.

    Only the months that late rows touch are written anew.
    """
    cfg, name = _cfg(cfg), f"contact_fact_monthly_{version}"
    sources = load_sources(spark, root, FACT_SOURCES)
    late = {source: scan_table(spark, root, f"late_{source}") for source in upkeep.CONTACT_IDS}
    upkeep.store_fact(sources, cfg, version, name)
    complete = {source: df.unionAll(late[source]) if source in late else df for source, df in sources.items()}
    upkeep.refresh_fact(spark, complete, late, cfg, version, name)
    return read_published(spark, name).drop("month")


def _unified(spark: SparkSession, root: str, cfg: FactConfig, version: str) -> DataFrame:
    bot_rows = scan_table(spark, root, "bot_sessions")
    if version == "v1":
        contained = bots.contained_sessions_v1(bot_rows, cfg)
    else:
        contained = bots.contained_sessions_v2(bots.bot_daily_sessions(bot_rows, cfg))
    return contacts.unify_contacts(_human(spark, root, cfg, version, bot_rows), contained, version)


def unify_contacts_v1(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """First build: human conversations and bot-only sessions reconciled and labelled."""
    return _unified(spark, root, _cfg(cfg), "v1")


def unify_contacts_v2(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Second build: human conversations and bot-only sessions reconciled and labelled."""
    return _unified(spark, root, _cfg(cfg), "v2")


def fact_daily_volume(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Daily contact counts of the second-build fact by channel, handling label and market."""
    return reports.fact_daily_volume(contacts.contact_list(load_sources(spark, root, FACT_SOURCES), _cfg(cfg), "v2"))


def fact_version_diff(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Conversation ids whose row counts differ between the two builds of the fact."""
    cfg = _cfg(cfg)
    sources = load_sources(spark, root, FACT_SOURCES)
    return reports.fact_version_diff(
        contacts.contact_list(sources, cfg, "v1"), contacts.contact_list(sources, cfg, "v2")
    )


def post_call_orphans(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Post-call conversations whose categories attach to no contact of the second build."""
    cfg = _cfg(cfg)
    legs = segments.kept_legs(scan_table(spark, root, "segments"), cfg)
    sessions = bots.contained_sessions_v2(bots.bot_daily_sessions(scan_table(spark, root, "bot_sessions"), cfg))
    tickets = claims.eligible_claims(scan_table(spark, root, "claims"), cfg, "v2")
    ids = [legs.select("conversation_id"), sessions.select("conversation_id")]
    ids.append(tickets.select(F.col("ticket_id").cast("string").alias("conversation_id")))
    return reports.post_call_orphans(scan_table(spark, root, "post_call"), union_padded(*ids), cfg)


def stored_market_rewrite(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Store contacts, replace the table by a query over itself that adds the market, then fill missing codes."""
    cfg = _cfg(cfg)
    name = "conversation_markets"
    markets = bots.conversation_market(scan_table(spark, root, "bot_sessions"))
    publish_table(contacts.longest_queues(agent_segments(spark, root, cfg), markets), name)
    countries = scan_table(spark, root, "skill_country")
    rewrite_table(spark, name, lambda stored: contacts.with_reporting_market(stored, countries, cfg))
    return read_published(spark, rewrite_table(spark, name, contacts.backfill_market))


def bot_recontact_rate(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Per month, how often customers come back within a week after bot-only and other bot contacts."""
    return bots.recontact_rate(scan_table(spark, root, "bot_sessions"), _cfg(cfg))


def customer_journeys(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Each customer's contacts joined into journeys that end after a quiet week, with agent time and reasons."""
    cfg = _cfg(cfg)
    contacts_made = bots.customer_contacts(scan_table(spark, root, "bot_sessions"), cfg)
    return journeys.customer_journeys(contacts_made, agent_segments(spark, root, cfg), scan_table(spark, root, "post_call"), cfg)


def ticket_backlog_daily(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Per day and support group, the tickets still open at the end of the day and their mean age."""
    return claims.ticket_backlog_daily(scan_table(spark, root, "claims"), _cfg(cfg))


def ticket_tag_sets(spark: SparkSession, root: str) -> DataFrame:
    """Sets of tags that tickets often carry together, and whether more often than by chance."""
    return tag_sets.frequent_tag_sets(scan_table(spark, root, "claims"))


# --- timed legs -------------------------------------------------------------------------


def queue_staffing_intervals(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Per queue and half hour: legs started, agent time and the most legs held at once, to plan staffing."""
    return routing.staffing_intervals(scan_table(spark, root, "timed_legs"), _cfg(cfg))


def queue_transfer_paths(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Per conversation, the queues it passed through, and how common its first and last queue are as a pair.

    The pairs are stored as table ``queue_transfer_pairs`` and read from there.
    """
    cfg, legs = _cfg(cfg), scan_table(spark, root, "timed_legs")
    pairs = publish_table(routing.transfer_pairs(routing.conversation_ends(legs, cfg)), "queue_transfer_pairs")
    return routing.rank_paths(routing.transfer_paths(legs, cfg), read_published(spark, pairs))


def contained_sessions_stream(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Follow bot sessions and agent legs as streams until caught up; bot-handled sessions and whether an agent took them up."""
    query, table = contained_sessions.start_stream(spark, table_path(root, "bot_sessions"), table_path(root, "timed_legs"), _cfg(cfg))
    query.awaitTermination()
    return contained_sessions.read_sessions(spark, table)


def queue_transfer_flow(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Queues with the share of transfer traffic that ends up with them when whole chains are followed.

    The transfers between queues are stored as table ``queue_moves`` and read from there.
    """
    paths = routing.transfer_paths(scan_table(spark, root, "timed_legs"), _cfg(cfg))
    moves = publish_table(transfer_flow.queue_moves(paths), "queue_moves")
    return transfer_flow.transfer_flow(read_published(spark, moves))


def bot_routing_quality(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """Per bot intent and first human queue, how many conversations had to be transferred on."""
    cfg = _cfg(cfg)
    ends = routing.conversation_ends(scan_table(spark, root, "timed_legs"), cfg)
    return routing.routing_quality(ends, scan_table(spark, root, "bot_sessions"), cfg)


def bot_handoff_times(spark: SparkSession, root: str, cfg: FactConfig | None = None) -> DataFrame:
    """For each bot session handed to a human queue, the wait for an agent and the agent's queue, if one came."""
    return routing.bot_handoffs(scan_table(spark, root, "bot_sessions"), scan_table(spark, root, "timed_legs"), _cfg(cfg))


# --- dimensions and load checks ---------------------------------------------------------


def skill_country_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Queue keys that repeat in the queue-country table and so multiply fact rows."""
    return reports.skill_country_conflicts(scan_table(spark, root, "skill_country"))


def skill_dim_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Queue keys with conflicting rows in the queue dimension, which multiply legs."""
    return reports.skill_dim_conflicts(scan_table(spark, root, "skill_dim"))


def channel_volume(spark: SparkSession, root: str, year: int = 2025, n: int = 10) -> DataFrame:
    """Per channel in one year: record count and weighted volume, for at most `n` channels."""
    return reports.channel_volume(scan_table(spark, root, "volume_facts"), year, n)


def source_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every contact-centre source, to check that loads arrived."""
    return reports.source_row_counts(load_sources(spark, root, CONTACT_SOURCES))


def source_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per calendar month of each dated source, to spot missing or partial loads."""
    return reports.source_monthly_counts(load_sources(spark, root, DATING_COLUMNS))


# --- catalog ----------------------------------------------------------------------------


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """The bot-session table cast to the landing types of its warehouse descriptor."""
    return conform_to_landing(scan_table(spark, root, "bot_sessions"), BOT_SESSIONS_DESCRIPTOR)


def table_sample_ingest(spark: SparkSession, root: str, limit: int = 1000) -> DataFrame:
    """Register the bot-session table by sampling it into a named table; returns the rows written."""
    table = sample_ingest(scan_table(spark, root, "bot_sessions"), "bot_sessions_sample", limit=limit)
    return read_published(spark, table)


def _register_views(spark: SparkSession, root: str) -> None:
    for name in CONTACT_SOURCES:
        scan_table(spark, root, name).createOrReplaceTempView(name)


def query_to_table(spark: SparkSession, root: str, sql: str = QUEUE_VOLUME_SQL) -> DataFrame:
    """Run a user's SQL over the sources, store the whole result and return its two-ended preview."""
    _register_views(spark, root)
    result = store_query_result(spark, sql, target="queue_volume_result", order_by=["queue_name", "factory_name"])
    return result.preview


def result_preview(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Total count with the first and last `n` catalog entries in id order."""
    return preview_ends(scan_table(spark, root, "catalog_tables"), ["id"], n)


def parsed_tags(spark: SparkSession, root: str) -> DataFrame:
    """The comma-separated tag text of catalog entries as tag lists."""
    return catalog.parsed_tags(scan_table(spark, root, "catalog_tables"))


def tag_filter(spark: SparkSession, root: str, selected: tuple[str, ...] = REPORTING_TAGS) -> DataFrame:
    """Catalog entries carrying at least one of the selected tags."""
    return catalog.tag_filter(scan_table(spark, root, "catalog_tables"), selected)


def tag_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The sorted distinct tags of catalog entries, ranked from 1."""
    return catalog.sorted_tag_vocabulary(scan_table(spark, root, "catalog_tables"))


def saved_query_tag_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The sorted distinct tags of saved queries, ranked from 1."""
    return catalog.sorted_tag_vocabulary(scan_table(spark, root, "saved_queries"))

