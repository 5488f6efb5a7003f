"""Approximate nearest neighbours by cosine, with an inverted multi-index.

Vectors are brought to length 1 and cut in two halves, each with a codebook of its own. A cell is a
pair of centroids, so two small codebooks give many fine cells. A query orders the centroids of each
half by distance and walks over the pairs in order of summed distance, which a heap yields one by
one, until the cells visited hold enough vectors. Those are ranked by their exact cosine.

The codebooks are learned from a bounded sample, but every vector is indexed. Cells are counted by
distinct vectors, so copies of one vector don't end a search early. Neighbouring cells share blocks of
bounded size and large cells are dealt over several; a task holds one block at a time, and each query
comes to a block once, with the list of cells that it visits there.

How many vectors a query must visit depends on the data. Where vectors form groups, a few hundredths
of them do; without any structure, as in random vectors of many dimensions, it takes about a third.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class IndexSettings:
    """`sample` bounds the rows that the codebooks are learned from; a query ranks at least the share `visit`
    of all distinct vectors, and never fewer than `least`."""

    centroids: int = 64
    sample: int = 20_000
    visit: float = 0.4
    least: int = 4_000
    rounds: int = 12
    block: int = 8_192


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of huge or tiny numbers stay finite
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances between rows and centroids."""
    return (rows * rows).sum(axis=1)[:, None] - 2 * rows @ centroids.T + (centroids * centroids).sum(axis=1)


def codebook(rows: np.ndarray, count: int, rounds: int) -> np.ndarray:
    """At most `count` centroids of the rows, by k-means from well-spread starts."""
    rows = np.unique(rows, axis=0)
    picked = [0]
    gap = distances(rows, rows[:1])[:, 0]
    random = np.random.default_rng(7)
    while len(picked) < min(count, len(rows)):
        weights = np.maximum(gap, 0)
        weights[picked] = 0
        picked.append(int(random.choice(len(rows), p=weights / weights.sum())) if weights.sum() else len(picked))
        gap = np.minimum(gap, distances(rows, rows[picked[-1:]])[:, 0])
    centroids = rows[picked]
    for _ in range(rounds):
        nearest = distances(rows, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """All pairs of places in order of the sum of their two distances."""
    left, right = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap = [(first[left[0]] + second[right[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(left[i]), int(right[j])
        # Each pair has one way in: along the second half, or from the row's start along the first.
        if j + 1 < len(right):
            heapq.heappush(heap, (first[left[i]] + second[right[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(left):
            heapq.heappush(heap, (first[left[i + 1]] + second[right[0]], i + 1, 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that have a direction: no nulls, not all zero, all finite."""
    vector = F.col("vector").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vectors.where("vec_id is not null").select("vec_id", vector.alias("vector"))
    return found.where(finite & F.exists("vector", lambda x: x != 0))


def search(vectors: DataFrame, queries: DataFrame, k: int, settings: IndexSettings | None = None) -> DataFrame:
    """The `k` nearest rows of `vectors` for each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` (bigint) and ``vector`` (numbers, one length for all). The score is the
    cosine of the original vectors; ties go to the smaller ``vec_id``. A query never finds the row with
    its own id, and finds all others if they are fewer than `k`. Vectors that are null, zero, or hold
    null or non-finite numbers take no part, neither as queries nor as candidates. Rows should have
    distinct ids; repeated ones are found repeatedly.
    """
    settings = settings or IndexSettings()
    vectors, queries = usable(vectors), usable(queries)
    context = vectors.sparkSession.sparkContext
    total = vectors.count()
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, settings.sample / max(total, 1)))
    sample = [row.vector for row in vectors.where(share).select("vector").toLocalIterator()]
    sample = sample or [row.vector for row in vectors.limit(1).collect()]
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], result)
    half = len(sample[0]) // 2
    known = unit_rows(np.array(sample))
    books = context.broadcast(
        [codebook(part, settings.centroids, settings.rounds) for part in (known[:, :half], known[:, half:])]
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = books.value
        for batch in batches:
            if len(batch):
                rows = unit_rows(_matrix(batch.column("vector")))
                left = distances(rows[:, :half], first).argmin(axis=1)
                cell = left * len(second) + distances(rows[:, half:], second).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int64())], [*batch.schema.names, "cell"])

    placed = vectors.mapInArrow(place, "vec_id bigint, vector array<double>, cell bigint")
    copies = placed.groupBy("cell", F.xxhash64("vector").alias("value")).count()
    filled = copies.groupBy("cell").agg(F.count("*").alias("distinct"), F.sum("count").alias("rows")).collect()
    # One entry per cell, and there are as many cells as pairs of centroids.
    cells, at = {}, 0.0
    for row in sorted(filled, key=lambda row: row.cell):
        blocks = -(-row.rows // settings.block)
        at = at if int(at) == int(at + row.rows / settings.block) else float(int(at) + 1)
        cells[row.cell] = (row.distinct, int(at), blocks)
        at += blocks if blocks > 1 else row.rows / settings.block
    sizes = context.broadcast(cells)
    enough = max(settings.least, settings.visit * sum(distinct for distinct, _, _ in cells.values()))
    names = ["block", "asks", "vec_id", "vector", "cells"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in place(batches):
            homes = np.array([sizes.value[cell][1:] for cell in batch.column("cell").to_pylist()], np.int64)
            mixed = batch.column("vec_id").to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            block = homes[:, 0] + (mixed >> np.uint64(32)).astype(np.int64) % homes[:, 1]
            own = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32)), batch.column("cell"))
            columns = [pa.array(block), pa.array(np.zeros(len(batch), np.int64)), *batch.columns[:2], own]
            yield pa.RecordBatch.from_arrays(columns, names)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = books.value
        for batch in batches:
            if not len(batch):
                continue
            rows = unit_rows(_matrix(batch.column("vector")))
            left, right = distances(rows[:, :half], first), distances(rows[:, half:], second)
            blocks, asking, visits = [], [], []
            for i in range(len(batch)):
                seen, here = 0, {}
                for a, b in cells_by_distance(left[i], right[i]):
                    cell = a * len(second) + b
                    distinct, start, count = sizes.value.get(cell, (0, 0, 0))
                    for block in range(start, start + count):
                        here.setdefault(block, []).append(cell)
                    seen += distinct
                    if seen >= enough:
                        break
                blocks += here
                visits += here.values()
                asking += [i] * len(here)
            query = [column.take(pa.array(asking, pa.int64())) for column in batch.columns]
            columns = [pa.array(blocks, pa.int64()), pa.array(np.ones(len(blocks), np.int64)), *query]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(visits, pa.list_(pa.int64()))], names)

    met = "block bigint, asks bigint, vec_id bigint, vector array<double>, cells array<bigint>"
    # Within a block its vectors come first, then the queries that visit it.
    together = vectors.mapInArrow(deal, met).unionAll(queries.mapInArrow(walk, met))
    together = together.repartition("block").sortWithinPartitions("block", "asks")
    n_cells = len(books.value[0]) * len(books.value[1])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, parts, held = None, [], None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch.column(n).to_numpy() for n in ("block", "asks")], axis=1)
            bounds = np.flatnonzero(np.any(np.diff(keys, axis=0) != 0, axis=1)) + 1
            for start, end in zip([0, *bounds], [*bounds, len(batch)], strict=True):
                part = batch.slice(start, end - start)
                ids, rows = part.column("vec_id").to_numpy(), _matrix(part.column("vector"))
                if here != keys[start][0]:
                    here, parts, held = keys[start][0], [], None
                if not keys[start][1]:
                    parts.append((ids, rows, part.column("cells").flatten().to_numpy()))
                elif parts:
                    held = held or tuple(np.concatenate(column) for column in zip(*parts, strict=True))
                    for query_id, query, cells in zip(ids, rows, part.column("cells"), strict=True):
                        visited = np.zeros(n_cells, bool)
                        visited[cells.values.to_numpy()] = True
                        near = np.flatnonzero(visited[held[2]] & (held[0] != query_id))
                        found, score = nearest(held[0][near], held[1][near], query, k)
                        columns = [np.full(len(found), query_id), found, score]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    found = together.mapInArrow(rank, "query_id bigint, vec_id bigint, score double")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(ids: np.ndarray, rows: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and cosines of the `k` rows nearest to the query, ties going to the smaller id."""
    # Sums row by row, unlike a product of matrices, give copies of a vector exactly the same score.
    score = (rows * query).sum(axis=1) / np.sqrt((rows * rows).sum(axis=1) * (query * query).sum())
    if len(ids) > k:
        kept = np.flatnonzero(score >= np.partition(score, -k)[-k])
        ids, score = ids[kept], score[kept]
    best = np.lexsort((ids, -score))[:k]
    return ids[best], score[best]
