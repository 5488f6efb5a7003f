"""Support tickets: eligibility rules, the ticket contact rollup and the latest ticket state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callfold.config import FactConfig
from callfold.functions.columns import classify, microseconds, seconds_between
from callfold.operators.aggregates import distinct_array, first_date, latest_non_null
from callfold.operators.filters import calendar_filter, date_window, exclude_like, exclude_regex, rule_with_exception

CLAIM_COLUMNS = (
    "ticket_id",
    "created_dt",
    "agent_group_name",
    "factory_name",
    "language_name",
    "contact_form_name",
    "agent_name",
    "subject_desc",
    "tag_list",
    "solved_dt",
    "claim_ai_typification",
    "claim_ai_subtypification",
)

TICKET_ATTRIBUTES = (
    "agent_group_name",
    "factory_name",
    "language_name",
    "contact_form_name",
    "claim_ai_typification",
    "claim_ai_subtypification",
)


def _ticket_rules(rows: DataFrame, cfg: FactConfig) -> DataFrame:
    rows = exclude_regex(rows, "tag_list", cfg.excluded_tag_regex)
    rows = exclude_like(rows, "tag_list", cfg.excluded_tag_like)
    rows = rows.where(F.upper("agent_name") != F.lit(cfg.system_agent))
    rows = exclude_regex(rows, "subject_desc", cfg.test_subject_regex, upper=True)
    rows = exclude_regex(rows, "agent_group_name", cfg.support_group_regex)
    rows = rows.where(seconds_between("created_dt", "solved_dt") > F.lit(cfg.min_solve_seconds))
    form = F.upper("contact_form_name")
    return rule_with_exception(
        rows,
        selector=F.col("agent_group_name") == F.lit(cfg.exception_group),
        general=~form.isin(list(cfg.excluded_forms)),
        exception=form == F.lit(cfg.exception_form),
    )


def market_of_language(c: str = "language_name", cfg: FactConfig | None = None):
    """Languages starting with PT map to the Brazilian market; anything else, NULL included, to SSC."""
    cfg = cfg or FactConfig()
    return classify([(F.col(c).like(cfg.brazil_language_like), cfg.brazil_market)], cfg.other_market)


def eligible_claims(claims: DataFrame, cfg: FactConfig, version: str) -> DataFrame:
    """Ticket records passing the tag, agent, subject, group, solve-time and form rules.

    The first build keeps tickets created in its calendar years; the second keeps
    every ticket created from the start date on, future dates included.
    Repeated records stay repeated; the language becomes the market.
    """
    if version == "v1":
        rows = calendar_filter(claims, "created_dt", cfg.claim_years)
    else:
        rows = date_window(claims, "created_dt", cfg.start, None)
    rows = _ticket_rules(rows, cfg)
    return rows.select(*[market_of_language(cfg=cfg).alias(c) if c == "language_name" else F.col(c) for c in CLAIM_COLUMNS])


def case_rollup(eligible: DataFrame, cfg: FactConfig) -> DataFrame:
    """One contact row per eligible ticket.

    First date, sorted distinct groups and vendors (a NULL vendor becomes the
    placeholder), the market of the latest record, and the latest non-NULL
    type and subtype. Channel is ``CASES`` and the label ``HUMAN``.
    """
    rolled = eligible.groupBy("ticket_id").agg(
        first_date("created_dt").alias("call_date"),
        distinct_array("agent_group_name").alias("skill_name"),
        distinct_array("factory_name", default=cfg.no_factory).alias("factory_name"),
        latest_non_null("language_name", "created_dt").alias("market_code"),
        latest_non_null("claim_ai_typification", "created_dt").alias("cat_bot"),
        latest_non_null("claim_ai_subtypification", "created_dt").alias("cat_pca"),
    )
    return rolled.select(
        F.col("ticket_id").alias("conversation_id"),
        "call_date",
        "skill_name",
        "factory_name",
        "market_code",
        F.lit("CASES").alias("channel_type"),
        "cat_bot",
        F.lit("HUMAN").alias("is_human"),
        "cat_pca",
    )


def ticket_latest_state(claims: DataFrame) -> DataFrame:
    """Current state of every ticket from all its records (no eligibility rules).

    First and last record times, record count and, per attribute, the value of
    the latest record where it is not NULL. Text is kept as is.
    """
    return claims.groupBy("ticket_id").agg(
        F.min("created_dt").alias("first_created"),
        F.max("created_dt").alias("last_created"),
        F.count(F.lit(1)).alias("records"),
        *[latest_non_null(c, "created_dt").alias(c) for c in TICKET_ATTRIBUTES],
    )



def ticket_reopen_rate(claims: DataFrame, cfg: FactConfig) -> DataFrame:
    """Per support group and month of a ticket's first record: tickets, solved and reopened ones.

    Only records created in the history window count. A record solves the
    ticket when its solve time is not before its own creation; the ticket is
    solved when any record does, and reopened when a record was created after
    its first such solve. The group is that of the ticket's earliest record
    (the least non-NULL name among records tied first). Every per-ticket value
    is a min or max, so a ticket with many records costs one partial row per task.
    """
    rows = date_window(claims, "created_dt", cfg.start, cfg.window_end())
    valid_solve = F.when(F.col("solved_dt") >= F.col("created_dt"), F.col("solved_dt"))
    earliest = F.min(
        F.struct(
            F.col("created_dt").alias("created"),
            F.col("agent_group_name").isNull().alias("no_group"),
            F.col("agent_group_name").alias("group"),
        )
    )
    tickets = rows.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(
        earliest.alias("first"),
        F.max("created_dt").alias("last_created"),
        F.min(valid_solve).alias("first_solved"),
    )
    solved = F.col("first_solved").isNotNull()
    reopened = solved & (F.col("last_created") > F.col("first_solved"))
    return tickets.groupBy(
        F.col("first.group").alias("agent_group_name"),
        F.trunc(F.col("first.created"), "month").alias("created_month"),
    ).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(solved).alias("solved_tickets"),
        F.count_if(reopened).alias("reopened_tickets"),
    )


def ticket_backlog_daily(claims: DataFrame, cfg: FactConfig) -> DataFrame:
    """Per day and support group: tickets open at the end of the day and their mean age in days.

    A ticket is open from its first record's day until the day before its solve. Its latest record
    gives group and solve time; of records tied there, an unsolved one wins, then the latest solve,
    then the first group name. Openings and solves are summed per day and added up over the days, so
    a ticket that stays open for years costs two rows, not one for each day.
    """
    as_of = cfg.window_end()
    latest = F.min(
        F.struct(
            (-microseconds("created_dt")).alias("newest"),
            F.col("solved_dt").isNotNull().alias("solved"),
            (-microseconds("solved_dt")).alias("latest_solve"),
            F.col("agent_group_name").isNull().alias("no_group"),
            F.col("agent_group_name").alias("group"),
            F.to_date("solved_dt").alias("closed"),
        )
    )
    tickets = claims.where("ticket_id is not null and created_dt is not null").groupBy("ticket_id").agg(
        F.to_date(F.min("created_dt")).alias("opened"), latest.alias("last")
    )
    seen_from = F.greatest("opened", F.lit(cfg.start))
    age_base = F.datediff("opened", F.lit(cfg.start)).cast("bigint")
    closed = F.col("last.closed")
    spans = tickets.where((F.col("opened") < F.lit(as_of)) & (closed.isNull() | (closed > seen_from)))
    changes = spans.select(
        F.col("last.group").alias("agent_group_name"),
        F.explode(
            F.array(
                F.struct(seen_from.alias("day"), F.lit(1).alias("n"), age_base.alias("base")),
                F.struct(closed.alias("day"), F.lit(-1).alias("n"), (-age_base).alias("base")),
            )
        ).alias("change"),
    ).where(F.col("change.day") < F.lit(as_of))
    daily = changes.groupBy("agent_group_name", F.col("change.day").alias("day")).agg(
        F.sum("change.n").alias("n"), F.sum("change.base").alias("base")
    )
    by_day = Window.partitionBy("agent_group_name").orderBy("day")
    totals = daily.select(
        "agent_group_name",
        F.sum("n").over(by_day).alias("open_tickets"),
        F.sum("base").over(by_day).alias("base"),
        F.sequence("day", F.date_sub(F.lead("day", 1, as_of).over(by_day), 1)).alias("days"),
    )
    mean_age = F.datediff("day", F.lit(cfg.start)) - F.col("base") / F.col("open_tickets")
    return (
        totals.where("open_tickets > 0")
        .withColumn("day", F.explode("days"))
        .select("day", "agent_group_name", "open_tickets", mean_age.alias("avg_age_days"))
    )
