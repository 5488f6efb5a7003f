"""Invariants of the contact fact: the same rows whatever the partitioning, aligned lists, and a
reporting market on every row. Run over the small tables with NULLs and repeated keys."""

import pytest

from callfold import jobs
from tests.rows import spark_rows

SETTINGS = {
    "few": {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024)},
    "many": {"spark.sql.shuffle.partitions": "17", "spark.sql.files.maxPartitionBytes": str(16 * 1024)},
}


def rows_under(spark, settings, build):
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return spark_rows(build())
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("version", ["v1", "v2"])
def test_fact_does_not_depend_on_partitioning(spark, data_dir, version):
    root = f"{data_dir}/odd"
    build = getattr(jobs, f"contact_fact_{version}")
    few = rows_under(spark, SETTINGS["few"], lambda: build(spark, root))
    many = rows_under(spark, SETTINGS["many"], lambda: build(spark, root))
    assert few == many
    assert sum(few.values()) > 0


@pytest.mark.parametrize("version", ["v1", "v2"])
def test_fact_lists_align_and_every_row_has_a_market(spark, data_dir, version):
    fact = getattr(jobs, f"contact_fact_{version}")(spark, f"{data_dir}/odd")
    for row in fact.collect():
        assert row["mercado"] is not None and row["market_code"] is not None
        lists = [row["skill_name"], row["factory_name"], row["skill_lookup"]]
        if row["skill_lookup"] is not None:
            assert len({len(x) for x in lists}) == 1, row["conversation_id"]
            assert [r["skill_name"] for r in row["skill_lookup"]] == row["skill_name"]
