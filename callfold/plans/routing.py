"""Reports on when agent legs took place: staffing per half hour, transfers between queues, waits after the bot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callfold.config import FactConfig
from callfold.functions.columns import EPOCH_NTZ, microseconds, trim_space
from callfold.operators.filters import date_window, value_filter

SECOND = 1_000_000
INTERVAL_MINUTES = 30
INTERVAL = INTERVAL_MINUTES * 60 * SECOND


def _time_of(micros: Column) -> Column:
    """The timestamp without time zone of whole minutes, given in microseconds since the epoch."""
    minutes = (micros / F.lit(60 * SECOND)).cast("int")
    return F.lit(EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), minutes)


def staffing_intervals(timed_legs: DataFrame, cfg: FactConfig) -> DataFrame:
    """Per queue and half hour with an active leg: legs started, seconds of agent time, most legs at once.

    Each leg counts as one more at its start and one less at its end. Summed per queue and moment,
    these changes are added up within each interval, so a busy queue is spread over as many tasks as
    it has intervals. What is still open is carried into the intervals that follow, also those in
    which nothing starts or ends; a leg therefore costs two rows, however long it lasts.
    """
    legs = value_filter(timed_legs, equals={"originating_direction_type": cfg.inbound}, not_null=("queue_name",))
    legs = legs.where("leg_end_datetime > leg_start_datetime").distinct()
    legs = legs.select(
        trim_space("queue_name").alias("queue_name"),
        microseconds("leg_start_datetime").alias("start"),
        microseconds("leg_end_datetime").alias("end"),
    )
    ends = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
    )
    changes = legs.select("queue_name", F.explode(ends).alias("e")).select("queue_name", "e.*")
    changes = changes.groupBy("queue_name", (F.col("at") - F.pmod("at", F.lit(INTERVAL))).alias("interval"), "at").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started")
    )
    so_far = F.sum("change").over(Window.partitionBy("queue_name", "interval").orderBy("at"))
    left = F.col("interval") + INTERVAL - F.col("at")  # from a change to the end of its interval
    sums = changes.withColumn("open", so_far).groupBy("queue_name", "interval").agg(
        F.sum("started").alias("started"),
        F.sum("change").alias("change"),
        F.max("open").alias("most"),
        F.sum(F.col("change") * left).alias("busy"),
        (F.min("at") > F.col("interval")).alias("quiet_start"),
    )
    by_time = Window.partitionBy("queue_name").orderBy("interval")
    carried = F.sum("change").over(by_time) - F.col("change")
    following = F.lead("interval").over(by_time)
    sums = sums.withColumns({"carried": carried, "next": following}).withColumn("kept", F.col("carried") + F.col("change"))
    changing = sums.select(
        "queue_name",
        "interval",
        "started",
        (F.col("busy") + F.col("carried") * INTERVAL).alias("busy"),
        # What is carried in counts as such unless something changes at the very start.
        F.greatest(F.col("carried") + F.col("most"), F.when(F.col("quiet_start"), F.col("carried"))).alias("peak_legs"),
    )
    gap = F.sequence(F.col("interval") + INTERVAL, F.col("next") - INTERVAL, F.lit(INTERVAL).cast("bigint"))
    steady = sums.where((F.col("kept") > 0) & (F.col("next") > F.col("interval") + INTERVAL)).select(
        "queue_name", F.explode(gap).alias("interval"), F.lit(0).alias("started"), (F.col("kept") * INTERVAL).alias("busy"), F.col("kept").alias("peak_legs")
    )
    return changing.where("peak_legs > 0").unionByName(steady).select(
        "queue_name",
        _time_of(F.col("interval")).alias("interval_start"),
        F.col("started").cast("bigint").alias("started"),
        (F.col("busy") / SECOND).alias("busy_seconds"),
        F.col("peak_legs").cast("bigint").alias("peak_legs"),
    )


def _queue_visits(timed_legs: DataFrame, cfg: FactConfig) -> DataFrame:
    """Per inbound leg with an id, a start and a queue: ``conversation_id`` and ``visit`` (start time, trimmed queue)."""
    present = ("conversation_id", "leg_start_datetime", "queue_name")
    legs = value_filter(timed_legs, equals={"originating_direction_type": cfg.inbound}, not_null=present)
    visit = F.struct(F.col("leg_start_datetime").alias("at"), trim_space("queue_name").alias("queue"))
    return legs.select("conversation_id", visit.alias("visit"))


def conversation_ends(timed_legs: DataFrame, cfg: FactConfig) -> DataFrame:
    """Per conversation its ``first_queue``, ``last_queue`` and whether it was ``transferred`` to another queue.

    These are least and greatest values, so no conversation's legs are gathered.
    """
    ends = _queue_visits(timed_legs, cfg).groupBy("conversation_id").agg(
        F.min("visit").alias("first"),
        F.max("visit").alias("last"),
        (F.min("visit.queue") != F.max("visit.queue")).alias("transferred"),
    )
    return ends.select("conversation_id", F.col("first.queue").alias("first_queue"), F.col("last.queue").alias("last_queue"), "transferred")


def transfer_pairs(ends: DataFrame) -> DataFrame:
    """How many transferred conversations each pair of first and last queue has, and the pair's rank.

    Equally common pairs share a rank. Ranks follow from how many pairs have each count; there are
    far fewer counts than pairs, and only they are put in order by one task.
    """
    pairs = ends.where("transferred").groupBy("first_queue", "last_queue").agg(F.count(F.lit(1)).alias("pair_conversations"))
    counts = pairs.groupBy("pair_conversations").agg(F.count(F.lit(1)).alias("pairs"))
    more = Window.orderBy(F.desc("pair_conversations")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("pair_conversations", (1 + F.coalesce(F.sum("pairs").over(more), F.lit(0))).alias("pair_rank"))
    return pairs.join(ranks, "pair_conversations").select("first_queue", "last_queue", "pair_conversations", "pair_rank")


def transfer_paths(timed_legs: DataFrame, cfg: FactConfig) -> DataFrame:
    """Per conversation, ``queue_path``: its queues in order of time, ties by name; a queue that follows itself counts once."""
    visits = _queue_visits(timed_legs, cfg).groupBy("conversation_id").agg(F.sort_array(F.collect_set("visit")).alias("visits"))
    queues = visits.select("conversation_id", F.transform("visits", lambda v: v["queue"]).alias("queues"))
    moved = F.filter("queues", lambda queue, i: (i == 0) | (queue != F.get("queues", i - 1)))
    return queues.select("conversation_id", moved.alias("queue_path"))


def rank_paths(paths: DataFrame, pairs: DataFrame) -> DataFrame:
    """`paths` with their ends, their number of transfers, and how common the pair of ends is."""
    ended = paths.select(
        "conversation_id",
        "queue_path",
        (F.size("queue_path") - 1).alias("transfers"),
        F.get("queue_path", F.lit(0)).alias("first_queue"),
        F.element_at("queue_path", -1).alias("last_queue"),
    )
    # Conversations without a transfer are no pair, also where others left a queue and came back to it.
    known = pairs.select(F.col("first_queue").alias("__first"), F.col("last_queue").alias("__last"), "pair_conversations", "pair_rank")
    moved = F.when(F.col("transfers") > 0, F.col("first_queue"))
    joined = ended.join(known, (moved == known["__first"]) & (F.col("last_queue") == known["__last"]), "left")
    return joined.drop("__first", "__last")


def routing_quality(ends: DataFrame, bot_sessions: DataFrame, cfg: FactConfig) -> DataFrame:
    """Per bot intent and first human queue: conversations, and those that had to be transferred on.

    A conversation whose bot rows name several intents counts once under each.
    """
    handed = value_filter(bot_sessions, equals={"originating_direction_type": cfg.inbound, "is_has_queue": 1}, not_null=("conversation_id",))
    intents = handed.select("conversation_id", "intent_type").distinct()
    return ends.join(intents, "conversation_id").groupBy("intent_type", "first_queue").agg(
        F.count(F.lit(1)).alias("conversations"), F.count_if("transferred").alias("transferred")
    )


def bot_handoffs(bot_sessions: DataFrame, timed_legs: DataFrame, cfg: FactConfig) -> DataFrame:
    """Per session that the bot handed to a human queue: the next agent leg of its conversation and the wait for it.

    Sessions and legs of a conversation are put in one order, from the latest back, and each session
    takes the leg seen last. Nothing is paired up, so a conversation with many sessions and many legs
    costs no more than their sum. Of legs at the same time the first queue name counts.
    """
    rows = date_window(bot_sessions, "conversation_start_datetime", cfg.legs_start, cfg.window_end())
    rows = value_filter(rows, equals={"originating_direction_type": cfg.inbound, "is_has_queue": 1}, not_null=("conversation_id",))
    sessions = rows.select("conversation_id", F.col("conversation_start_datetime").alias("at")).distinct()
    legs = value_filter(
        timed_legs, equals={"originating_direction_type": cfg.inbound}, not_null=("conversation_id", "leg_start_datetime")
    )
    queue = trim_space("queue_name")
    legs = legs.groupBy("conversation_id", F.col("leg_start_datetime").alias("at")).agg(F.min(queue).alias("queue_name"))
    leg = F.struct(F.col("at").alias("start"), "queue_name")
    both = sessions.withColumns({"leg": F.lit(None).cast("struct<start:timestamp_ntz,queue_name:string>"), "is_session": F.lit(True)}).unionByName(
        legs.select("conversation_id", "at", leg.alias("leg"), F.lit(False).alias("is_session"))
    )
    # A leg at the session's own time answers it, so legs come first.
    backwards = Window.partitionBy("conversation_id").orderBy(F.desc("at"), "is_session").rowsBetween(Window.unboundedPreceding, 0)
    answered = both.withColumn("next", F.last("leg", ignorenulls=True).over(backwards)).where("is_session")
    return answered.select(
        "conversation_id",
        F.col("at").alias("session_start"),
        F.col("next.start").alias("leg_start"),
        F.col("next.queue_name").alias("queue_name"),
        ((microseconds("next.start") - microseconds("at")) / SECOND).alias("wait_seconds"),
    )
