"""Which bot-handled sessions stay with the bot, told while sessions and agent legs keep arriving.

Both tables are read as file streams. The state keeps, per conversation, the times of its bot-handled
sessions and of its agent legs, so rows may arrive in any order, late by any time, or more than once.
Each micro-batch publishes the sessions of the conversations that it touched. A session counts as left
to the bot until a fitting leg arrives, and can't change back; a batch that is published twice after a
restart therefore changes nothing. The state grows with the number of conversations: on a cluster, let
``spark.sql.streaming.stateStore.providerClass`` name a state store that keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from callfold.config import FactConfig
from callfold.operators.filters import date_window, value_filter
from callfold.plans.bots import contained_rows
from callfold.schemas import BOT_SESSIONS, TIMED_LEGS
from callfold.session import new_run_tag
from callfold.streaming.load_audit import stream_locations, stream_source

SESSIONS = "conversation_id string, session_start timestamp_ntz, is_human string"


def _follow(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    folder, name_filter = stream_source(spark, source, schema)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    return (reader.option("pathGlobFilter", name_filter) if name_filter else reader).parquet(folder)


def running_sessions(bot_sessions: DataFrame, timed_legs: DataFrame, cfg: FactConfig) -> DataFrame:
    """Bot-handled sessions since leg times began: ``BOTH`` if an inbound leg started within the next 24 hours.

    Sessions without a conversation id match no leg. Each time is a group of its own for them.
    """
    no_time = F.lit(None).cast("timestamp_ntz")
    sessions = date_window(contained_rows(bot_sessions, cfg), "conversation_start_datetime", cfg.legs_start, None)
    start = F.col("conversation_start_datetime")
    sessions = sessions.select("conversation_id", F.when(F.isnull("conversation_id"), start).alias("alone"), start.alias("session"), no_time.alias("leg"))
    present = ("conversation_id", "leg_start_datetime")
    legs = value_filter(timed_legs, equals={"originating_direction_type": cfg.inbound}, not_null=present)
    legs = legs.select("conversation_id", no_time.alias("alone"), no_time.alias("session"), F.col("leg_start_datetime").alias("leg"))
    known = sessions.unionAll(legs).groupBy("conversation_id", "alone").agg(
        F.collect_set("session").alias("sessions"), F.collect_set("leg").alias("legs")
    )
    day = F.make_dt_interval(F.lit(1))
    taken_up = F.exists("legs", lambda leg: (leg >= F.col("session_start")) & (leg <= F.col("session_start") + day))
    return known.withColumn("session_start", F.explode("sessions")).select(
        "conversation_id", "session_start", F.when(taken_up, "BOTH").otherwise("NOT_HUMAN").alias("is_human")
    )


def start_stream(
    spark: SparkSession, sessions: str, legs: str, cfg: FactConfig, files_per_batch: int = 1000, available_now: bool = True
) -> tuple[StreamingQuery, str]:
    """Start the stream over the two tables' folders; returns the running query and the table it publishes.

    The same folders and dates resume the same state. With `available_now` the stream takes in every
    file present and stops; otherwise it keeps watching.
    """
    places = stream_locations(spark, sessions, "contained_sessions", legs, cfg.legs_start, cfg.window_end(), table="sessions")
    # An empty first part, so the table can be read before any session arrives.
    spark.createDataFrame([], SESSIONS).write.mode("ignore").parquet(f"{places.table}/epoch=-1/run=none")
    found = running_sessions(
        _follow(spark, sessions, BOT_SESSIONS, files_per_batch), _follow(spark, legs, TIMED_LEGS, files_per_batch), cfg
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.parquet(f"{places.table}/epoch={epoch_id}/run={new_run_tag()}")

    writer = found.writeStream.outputMode("update").option("checkpointLocation", places.checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), places.table


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Every session published so far, once, with its latest state."""
    published = spark.read.schema(f"{SESSIONS}, epoch bigint, run string").parquet(table)
    taken_up = F.max(F.col("is_human") == "BOTH")
    return published.groupBy("conversation_id", "session_start").agg(F.when(taken_up, "BOTH").otherwise("NOT_HUMAN").alias("is_human"))
