"""Nearest neighbours against a comparison with all vectors."""

import numpy as np

from callfold.llm import neighbours


def test_neighbours_reach_the_recall_of_a_full_search(spark):
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(3000, 16))
    rows[1500:2300] = rows[7]  # many copies of one vector
    data = [(i, row.tolist()) for i, row in enumerate(rows)]
    bad = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16)]
    vectors = spark.createDataFrame([*data, *bad], "vec_id bigint, vector array<double>")
    settings = neighbours.IndexSettings(centroids=16, least=100, block=200)
    found = neighbours.search(vectors, vectors.where("vec_id % 50 = 0"), 5, settings).collect()
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    hits = total = 0
    for query in range(0, 3000, 50):
        cosines = np.round(unit @ unit[query], 12)
        cosines[query] = -2
        expected = np.lexsort((np.arange(3000), -cosines))[:5].tolist()
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])]
        assert len(got) == 5
        hits, total = hits + len(set(got) & set(expected)), total + 5
    assert hits / total >= 0.9
    few = neighbours.search(vectors.where("vec_id < 3 or vec_id > 4999"), vectors.where("vec_id = 0 or vec_id > 4999"), 5)
    assert few.count() == 2 and neighbours.search(vectors.limit(0), vectors, 5).count() == 0
