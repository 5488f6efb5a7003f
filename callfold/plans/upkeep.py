"""Keeping a stored contact fact current when source rows arrive late, without building it anew.

A contact depends only on source rows with its own id. So the contacts of the ids that late rows
name are built again from all their rows, and of the stored fact only the months that hold them,
before or after, are written anew. A late row can move a contact to another month: a conversation
or ticket is dated by its earliest row.

Few rows have such an id, so all tables are first narrowed by a small table of hashed ids, which every
task holds. Only rows that pass are moved to be compared with the ids themselves.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callfold.config import FactConfig
from callfold.plans.contacts import contact_fact
from callfold.session import new_run_tag, shared_root
from callfold.sources.sinks import PublishedTable, publish_table, read_published, replace_partitions

#: The id by which each growing source's rows belong to a contact.
CONTACT_IDS = {"segments": "conversation_id", "bot_sessions": "conversation_id", "claims": "ticket_id", "post_call": "conversation_id"}

#: The month of contacts without a date.
UNDATED = "undated"

#: Most rows of the table of hashed ids, each with 64 marks. More ids than marks make it pass more rows, not wrong ones.
MARK_ROWS = 1 << 20


def contact_month() -> Column:
    """The calendar month of ``call_date`` as text, by which the stored fact is partitioned."""
    return F.coalesce(F.date_format("call_date", "yyyy-MM"), F.lit(UNDATED)).alias("month")


def store_fact(sources: Mapping[str, DataFrame], cfg: FactConfig, version: str, name: str) -> PublishedTable:
    """Build the whole fact and store it as table `name`, one partition a month."""
    return publish_table(contact_fact(dict(sources), cfg, version).select("*", contact_month()), name, partition_by=["month"])


def changed_ids(late: Mapping[str, DataFrame]) -> DataFrame:
    """The distinct ids (``id``) of late rows; rows without one are a contact of their own, so null counts as an id."""
    ids = [late[name].select(F.col(key).alias("id")) for name, key in CONTACT_IDS.items() if name in late]
    return reduce(DataFrame.unionAll, ids).distinct()


def _mark(key: Column) -> tuple[Column, Column]:
    """The row and the bit that stand for an id among the hashed ids; a null id has its own, too."""
    code = F.xxhash64(key.cast("string"))
    return F.pmod(code, F.lit(MARK_ROWS)), F.pmod(F.shiftright(code, 32), F.lit(64)).cast("int")


def hashed_ids(ids: DataFrame) -> DataFrame:
    """At most `MARK_ROWS` rows (``place``, ``marks``) that tell of most other ids that they aren't among `ids`."""
    place, bit = _mark(F.col("id"))
    marked = ids.select(place.alias("place"), bit.alias("bit"))
    return marked.groupBy("place").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("marks"))


def match_hashed(df: DataFrame, key: str, hashed: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) every row whose id is among the hashed ones, and few others; moves no row of `df`."""
    place, bit = _mark(df[key])
    return df.join(F.broadcast(hashed), (place == hashed["place"]) & (F.getbit(hashed["marks"], bit) == 1), how)


def refresh_fact(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    late: Mapping[str, DataFrame],
    cfg: FactConfig,
    version: str,
    name: str,
) -> list[str]:
    """Bring the stored fact `name` up to date with `late` rows; returns the months written anew.

    `sources` are all source tables, late rows included. `cfg` must have the window the fact was built
    with. The result equals a fact built from `sources` in full, and files of other months aren't
    touched. A run that was interrupted can be repeated.
    """
    path = f"{shared_root(spark)}/refresh-{new_run_tag()}"
    changed_ids(late).write.parquet(f"{path}/ids")
    ids = spark.read.parquet(f"{path}/ids")
    hashed_ids(ids).write.parquet(f"{path}/hashed")
    hashed = spark.read.parquet(f"{path}/hashed")

    def matching(df: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
        return match_hashed(df, key, hashed, "left_semi").join(ids, df[key].eqNullSafe(ids["id"]), how)

    touched = {n: matching(df, CONTACT_IDS[n]) if n in CONTACT_IDS else df for n, df in sources.items()}
    contact_fact(touched, cfg, version).select("*", contact_month()).write.parquet(f"{path}/contacts")
    fresh = spark.read.parquet(f"{path}/contacts")

    stored = read_published(spark, name)
    before = matching(stored.select("conversation_id", "month"), "conversation_id")
    months = sorted(r.month for r in before.select("month").union(fresh.select("month")).distinct().collect())  # a few a year
    rewritten = stored.where(F.col("month").isin(months))
    others = match_hashed(rewritten, "conversation_id", hashed, "left_anti")
    kept = others.unionByName(matching(rewritten, "conversation_id", "left_anti"))
    replace_partitions(spark, name, kept.unionByName(fresh), "month", months)
    return months
