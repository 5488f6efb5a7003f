"""Taking late rows into a stored contact fact."""

import datetime as dt

import pytest

from callfold.config import FactConfig
from callfold.plans import upkeep
from callfold.plans.contacts import contact_fact
from callfold.sources.sinks import read_published
from callfold.sources.tables import scan_table
from tests import builders
from tests.rows import spark_rows

CFG = FactConfig(as_of=dt.date(2026, 7, 1))
FACT_SOURCES = ("segments", "skill_dim", "bot_sessions", "claims", "post_call", "skill_country")


def files_by_month(table):
    found = {}
    for row in table.selectExpr("month", "_metadata.file_path as file").distinct().collect():
        found.setdefault(row.month, set()).add(row.file)
    return found


@pytest.mark.parametrize("version", ["v1", "v2"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_refreshed_fact_equals_a_full_build(spark, data_dir, folder, version):
    root, name = f"{data_dir}/{folder}", f"fact_{version}_{folder.replace('.', '_')}"
    sources = {n: scan_table(spark, root, n) for n in FACT_SOURCES}
    late = {n: scan_table(spark, root, f"late_{n}") for n in upkeep.CONTACT_IDS}
    upkeep.store_fact(sources, CFG, version, name)
    before = files_by_month(read_published(spark, name))
    complete = {n: df.unionAll(late[n]) if n in late else df for n, df in sources.items()}
    months = upkeep.refresh_fact(spark, complete, late, CFG, version, name)
    stored = read_published(spark, name)
    after = files_by_month(stored)
    assert spark_rows(stored.drop("month")) == spark_rows(contact_fact(complete, CFG, version))
    unchanged = set(before) - set(months)
    assert months and {m: before[m] for m in unchanged} == {m: after[m] for m in set(after) - set(months)}
    if folder == "sf0.01":
        assert len(unchanged) > len(months)
    # A second run changes nothing.
    assert upkeep.refresh_fact(spark, complete, late, CFG, version, name) == months
    assert spark_rows(read_published(spark, name).drop("month")) == spark_rows(contact_fact(complete, CFG, version))


def test_a_conversation_moves_to_the_month_of_its_late_first_leg(spark):
    early, day = dt.date(2024, 3, 5), dt.date(2024, 4, 2)
    sources = builders.sources(spark, segs=[{"conversation_date": day}, {"conversation_id": "c2", "conversation_date": dt.date(2024, 5, 1)}])
    late = {"segments": builders.sources(spark, segs=[{"conversation_date": early}])["segments"]}
    upkeep.store_fact(sources, CFG, "v1", "moved_fact")
    complete = sources | {"segments": sources["segments"].unionAll(late["segments"])}
    assert upkeep.refresh_fact(spark, complete, late, CFG, "v1", "moved_fact") == ["2024-03", "2024-04"]
    rows = read_published(spark, "moved_fact").select("conversation_id", "call_date", "month").collect()
    assert sorted(map(tuple, rows)) == [("c1", early, "2024-03"), ("c2", dt.date(2024, 5, 1), "2024-05")]


def test_rows_of_other_ids_are_set_aside_before_any_join_by_id(spark):
    ids = spark.createDataFrame([(f"c{i}",) for i in range(0, 20_000, 1_000)] + [(None,)], "id string")
    rows = spark.createDataFrame([(f"c{i}",) for i in range(20_000)] + [(None,)] * 3, "k string")
    hashed = upkeep.hashed_ids(ids)
    passed = [r.k for r in upkeep.match_hashed(rows, "k", hashed, "left_semi").collect()]
    assert {r.id for r in ids.collect()} <= set(passed) and passed.count(None) == 3 and len(passed) < 40
    assert upkeep.match_hashed(rows, "k", hashed, "left_anti").count() == 20_003 - len(passed)


def test_ids_that_share_a_hash_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(upkeep, "MARK_ROWS", 1)  # 64 marks for 300 ids
    day, later = dt.date(2024, 4, 2), dt.date(2024, 5, 3)
    segs = [{"conversation_id": f"c{i}", "conversation_date": day} for i in range(300)] + [{"conversation_id": None, "conversation_date": day}]
    sources = builders.sources(spark, segs=segs)
    late_rows = [{"conversation_id": i, "conversation_date": later} for i in (*(f"c{n}" for n in range(0, 300, 3)), "new", None)]
    late = {"segments": builders.sources(spark, segs=late_rows)["segments"]}
    upkeep.store_fact(sources, CFG, "v2", "shared_hash_fact")
    complete = sources | {"segments": sources["segments"].unionAll(late["segments"])}
    assert upkeep.refresh_fact(spark, complete, late, CFG, "v2", "shared_hash_fact") == ["2024-04", "2024-05"]
    stored = read_published(spark, "shared_hash_fact").drop("month")
    assert spark_rows(stored) == spark_rows(contact_fact(complete, CFG, "v2"))
