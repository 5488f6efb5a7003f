"""Suggesting names of the queue dimension for queues that it lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfold.functions.columns import normalize_text, trim_space

LETTERS = 3


def _sequences(name: Column) -> Column:
    """The distinct runs of three characters of a name; a shorter name is one run."""
    last = F.greatest(F.char_length(name) - LETTERS + 1, F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(name, i, F.lit(LETTERS))))


def suggestions(unmatched: DataFrame, skill_dim: DataFrame) -> DataFrame:
    """`unmatched` queues (``skill_name``, ``legs``) with the most similar queue of the dimension.

    Similarity is the share of three-character runs that two names have in common, whatever their
    case; ties go to the first name. Only names with a common run meet, and spellings that differ in
    case or outer blanks are compared once. Where no name has a common run, the suggestion is null.
    """
    key = normalize_text("skill_name", upper=True)
    wanted = unmatched.select(key.alias("key")).distinct().withColumn("runs", _sequences(F.col("key")))
    known = skill_dim.select(trim_space("Nombre_de_Cola").alias("queue")).where("queue is not null").distinct()
    known = known.withColumn("runs", _sequences(F.upper("queue")))
    sides = [df.select(name, F.size("runs").alias(f"{name}_runs"), F.explode("runs").alias("run")) for df, name in ((wanted, "key"), (known, "queue"))]
    common = sides[0].join(sides[1], "run").groupBy("key", "queue", "key_runs", "queue_runs").agg(F.count(F.lit(1)).alias("common"))
    similarity = F.col("common") / (F.col("key_runs") + F.col("queue_runs") - F.col("common"))
    best = common.groupBy("key").agg(F.min(F.struct((-similarity).alias("distance"), "queue")).alias("best"))
    return unmatched.join(best, key == best["key"], "left").select(
        "skill_name", "legs", F.col("best.queue").alias("suggested_queue"), (-F.col("best.distance")).alias("similarity")
    )
