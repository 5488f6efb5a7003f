"""Sets of tags that tickets often carry together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfold.functions.columns import parse_tags
from callfold.session import new_run_tag, shared_root

WORD = 62  # tags that share one whole number, a bit each


def _larger_sets(rows: DataFrame, words: list[str], n_tags: int, least: Column) -> DataFrame:
    """The sets that follow from each row's set by adding one later tag and all that always come with it.

    `rows` holds tag lists of tickets beside a set that they contain. The tags that tickets have in
    common are those whose bits are set in all of them. A set that gains a tag before the added one
    follows from another set as well and is left to that one, so each set is found once.
    """
    later = F.filter("items", lambda i: (i > F.col("core")) & ~F.array_contains("members", i))
    grown = rows.withColumn("added", F.explode(later)).groupBy("members", "added").agg(
        F.sum("tickets").alias("tickets"), *[F.bit_and(w).alias(w) for w in words]
    )
    bits = F.array(*words)
    common = F.filter(
        F.sequence(F.lit(0), F.lit(n_tags - 1)),
        lambda i: F.getbit(F.get(bits, F.floor(i / WORD).cast("int")), i % WORD) == 1,
    )

    def earlier(c: str) -> Column:
        return F.size(F.filter(c, lambda i: i < F.col("added")))

    found = grown.where(F.col("tickets") >= least).withColumn("common", common).where(earlier("common") == earlier("members"))
    return found.select(F.col("common").alias("members"), F.col("added").alias("core"), "tickets", *words)


def frequent_tag_sets(claims: DataFrame, percent: int = 1) -> DataFrame:
    """Sets of two or more tags that at least `percent` percent of all tickets carry, with share and lift.

    A set is left out if another tag comes with it on every ticket, so a long list of tags that many
    tickets share gives one row, not one for each part of it. Tickets with equal tags are counted
    together first. Sets are grown a tag at a time; each step is stored under the shared folder and
    joined to the tickets by its last added tag.
    """
    spark = claims.sparkSession
    folder = f"{shared_root(spark)}/tag-sets-{new_run_tag()}"
    tickets = claims.where("ticket_id is not null")
    total = tickets.select("ticket_id").distinct().count()
    least = F.lit(total * percent / 100)
    tagged = tickets.select("ticket_id", F.explode(parse_tags("tag_list")).alias("tag")).distinct()
    # At most 100 / percent times as many as a ticket has tags on average.
    common = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("tickets")).where(F.col("tickets") >= least).collect()
    numbered = [
        (r.tag, i, i // WORD, 1 << i % WORD, r.tickets / total) for i, r in enumerate(sorted(common, key=lambda r: r.tag))
    ]
    tags = spark.createDataFrame(numbered, "tag string, item int, word int, bit bigint, share double")
    n_tags = max(len(numbered), 1)
    words = [f"word_{k}" for k in range(-(-n_tags // WORD))]

    lists = tagged.join(tags, "tag").groupBy("ticket_id").agg(
        F.sort_array(F.collect_list("item")).alias("items"),
        *[F.sum(F.when(F.col("word") == k, F.col("bit")).otherwise(0)).alias(w) for k, w in enumerate(words)],
    )
    lists = lists.groupBy("items", *words).agg(F.count(F.lit(1)).alias("tickets"))
    lists.write.parquet(f"{folder}/tickets")
    lists = spark.read.parquet(f"{folder}/tickets")

    rows = lists.withColumns({"members": F.array().cast("array<int>"), "core": F.lit(-1)})
    steps: list[DataFrame] = []
    while not steps or not steps[-1].isEmpty():
        path = f"{folder}/sets-{len(steps)}"
        _larger_sets(rows, words, n_tags, least).write.parquet(path)
        steps.append(spark.read.parquet(path))
        sets = steps[-1].select("members", "core", *[F.col(w).alias(f"set_{w}") for w in words])
        contained = reduce(Column.__and__, [F.col(w).bitwiseAND(F.col(f"set_{w}")) == F.col(f"set_{w}") for w in words])
        rows = lists.withColumn("core", F.explode("items")).join(sets, "core").where(contained)

    sets = reduce(DataFrame.unionAll, steps).where(F.size("members") > 1).select("members", "tickets")
    named = sets.withColumn("item", F.explode("members")).join(tags, "item").groupBy("members", "tickets").agg(
        F.sort_array(F.collect_list(F.struct("item", "tag", "share"))).alias("tags")
    )
    by_chance = F.aggregate("tags", F.lit(1.0), lambda product, t: product * t["share"])
    share = F.col("tickets") / F.lit(total)
    return named.select(F.col("tags.tag").alias("tags"), "tickets", share.alias("share"), (share / by_chance).alias("lift"))
