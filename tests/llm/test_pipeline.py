"""The cleaning pipeline on small folders of tables with odd rows."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, Row_Key string, token_ids string, decoded string"


def prose(rng, n=60):
    """Made up for the test."""
    return " ".join(rng.choice(["ta", "me", "ru", "so"]) + rng.choice(["na", "der", "mis", "tok"]) + str(rng.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(8)
    good = [prose(rng) for _ in range(40)]
    junk = ["!!! ### " * rng.randint(10, 40) for _ in range(40)]
    item = " ".join(f"item{i}" for i in range(12))
    #: A made-up address.
    texts = [*good, *junk, good[0], f"{prose(rng)} {item}", f"{prose(rng)} joe@example.com", None, ""]
    rows = [(i, text, "en", None, len(text or ""), f"r{i}", "own", "own") for i, text in enumerate(texts)]
    rows += [rows[1], (None, prose(rng), None, None, None, None, None, None)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 40), 0) for i in range(80)] + [(None, 1, None), (3, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("x", item), (None, None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_does_its_work(spark, folder):
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(range(40)) <= set(out) and not set(range(40, 81)) & set(out)  # junk and the copy are gone
    assert 81 not in out and None in out  # the benchmark passage; a row without an id stays
    assert out[82].text.endswith("[EMAIL]") and out[82].n_chars == len(out[82].text)
    assert all(r.round_trip and r.token_ids == "own" and r.decoded == "own" for i, r in out.items() if i is not None)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for table in (docs.limit(0), docs.select("doc_id", "text")):
        found = stage(spark, table, folder)
        assert found.columns[: len(table.columns)] == table.columns
        assert found.count() <= table.count()
        if name != "tokens":
            assert found.columns == table.columns
