"""Customers' contacts joined into journeys, to see what solving one problem takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callfold.config import FactConfig
from callfold.operators.filters import date_window

QUIET_DAYS = 7


def customer_journeys(contacts: DataFrame, legs: DataFrame, post_call: DataFrame, cfg: FactConfig) -> DataFrame:
    """Per customer and journey: first and last contact, contacts, those with an agent, agent time and reasons.

    `contacts` holds one row per customer and conversation, timed by ``at``. A contact more than seven
    days after the customer's previous one begins a new journey. Legs and categories are reduced to one
    row per conversation before they are joined, so no contact is repeated. A conversation with several
    customers counts fully for each.
    """
    in_order = Window.partitionBy("customer_id").orderBy("at", "conversation_id")
    quiet = F.col("at") > F.lag("at").over(in_order) + F.make_dt_interval(F.lit(QUIET_DAYS))
    numbered = contacts.withColumn("begins", F.coalesce(quiet, F.lit(False)).cast("int"))
    numbered = numbered.withColumn("journey", F.sum("begins").over(in_order))
    handled = legs.where("conversation_id is not null").groupBy("conversation_id").agg(F.sum("aht").alias("handle_seconds"), F.lit(1).alias("handled"))
    rated = date_window(post_call, "load_datetime", cfg.start, cfg.window_end()).where("conversation_id is not null")
    reasons = rated.groupBy("conversation_id").agg(F.collect_set("first_category").alias("reasons"))
    joined = numbered.join(handled, "conversation_id", "left").join(reasons, "conversation_id", "left")
    return (
        joined.groupBy("customer_id", "journey")
        .agg(
            F.min("at").alias("journey_start"),
            F.max("at").alias("journey_end"),
            F.count(F.lit(1)).alias("contacts"),
            F.count("handled").alias("agent_contacts"),
            F.coalesce(F.sum("handle_seconds"), F.lit(0)).alias("handle_seconds"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons"),
        )
        .drop("journey")
    )
