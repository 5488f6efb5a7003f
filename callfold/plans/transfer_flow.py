"""Where chains of transfers between queues end up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfold.session import new_run_tag, shared_root

FOLLOWED = 0.85  # share of a queue's traffic that goes on along its transfers; the rest starts anew at any queue
STEPS_PER_JOB = 10


def queue_moves(paths: DataFrame) -> DataFrame:
    """How often each queue directly follows another in the ``queue_path`` of a conversation."""
    after = F.slice("queue_path", F.lit(2), F.size("queue_path"))
    pairs = F.zip_with("queue_path", after, lambda a, b: F.struct(a.alias("source"), b.alias("target")))
    moves = paths.select(F.explode(pairs).alias("move")).where("move.target is not null")
    return moves.groupBy("move.source", "move.target").agg(F.count(F.lit(1)).alias("moves"))


def transfer_flow(moves: DataFrame, error: float = 1e-5) -> DataFrame:
    """Per queue: transfers into and out of it, and its share (``score``) of traffic that follows transfers.

    Traffic starts evenly at all queues. At each step `FOLLOWED` of it goes on along the transfers out
    of its queue, in proportion to their number; the score is all traffic that passes a queue,
    scaled to a sum of 1. Where a queue has no transfers out, its traffic starts anew at any queue, which
    the scaling accounts for. Steps go on until what is still under way can change no score by more
    than the relative `error`. `moves` is read several times and should be a stored table.
    """
    spark = moves.sparkSession
    folder = f"{shared_root(spark)}/transfer-flow-{new_run_tag()}"
    into = moves.select(F.col("target").alias("queue_name"), F.col("moves").alias("into"), F.lit(0).alias("out"))
    out = moves.select(F.col("source").alias("queue_name"), F.lit(0).alias("into"), F.col("moves").alias("out"))
    queues = into.unionAll(out).groupBy("queue_name").agg(F.sum("into").alias("transfers_in"), F.sum("out").alias("transfers_out"))
    queues.write.parquet(f"{folder}/queues")
    queues = spark.read.parquet(f"{folder}/queues")

    weight = F.col("moves") * FOLLOWED / F.col("transfers_out")
    links = moves.join(queues, moves["source"] == queues["queue_name"]).select("source", "target", weight.alias("weight"), F.lit(0.0).alias("stays"))
    # A link of each queue to itself takes along what has passed so far.
    links = links.unionAll(queues.select("queue_name", "queue_name", F.lit(0.0), F.lit(1.0)))
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    flow = queues.select("queue_name", F.lit(1.0).alias("moving"), F.lit(1.0).alias("passed"))
    jobs, under_way = 0, None
    while under_way is None or under_way > error:
        for _ in range(STEPS_PER_JOB):
            arrived = F.sum(F.col("moving") * F.col("weight"))
            flow = flow.join(links, flow["queue_name"] == links["source"]).groupBy(F.col("target").alias("queue_name")).agg(
                arrived.alias("moving"), (F.sum(F.col("passed") * F.col("stays")) + arrived).alias("passed")
            )
        flow.write.parquet(f"{folder}/flow-{jobs}")
        flow = spark.read.parquet(f"{folder}/flow-{jobs}")
        moving, total = flow.agg(F.sum("moving"), F.sum("passed")).first()
        # Every queue has passed at least 1, so this bounds the relative error too.
        jobs, under_way = jobs + 1, (moving or 0.0) * FOLLOWED / (1 - FOLLOWED)
    scores = flow.select("queue_name", (F.col("passed") / F.lit(total)).alias("score"))
    return queues.join(scores, "queue_name").select("queue_name", "transfers_in", "transfers_out", "score")
