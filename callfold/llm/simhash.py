"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits; texts are linked when their fingerprints differ in few of them, and
linked texts form groups. Equal fingerprints are reduced to one row before any comparison.

Candidates come from the pigeonring principle. Cut the bits into a ring of as many segments as
`max_distance` + 1. If two fingerprints differ in at most `max_distance` bits, then from some segment
on, every chain of 1, 2, 3, ... consecutive segments differs in less than its own length: the first
segment not at all, the first two in at most one bit, the first three in at most two. Halving the
second and third segment turns this into equal parts: two of the four halves must agree, at least
one of them in the second segment. Fingerprints that share such a key meet in one bucket; pairs are
then held against the chain's budgets and last against the whole distance.

A bucket's fingerprints are linked by a search that compares each one only with those not reached
yet, so a bucket of many alike gives one link for each, not all pairs. Buckets too large for one
task are dealt into blocks, and every two blocks meet once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from callfold.llm.components import connected_components
from callfold.llm.pieces import groups_of
from callfold.llm.rows import with_row_keys
from callfold.session import ensure_checkpoint_dir

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")

#: Fingerprints of one bucket that a task compares at once.
BLOCK = 20_000


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.encode().translate(_LOWER).split(b" ")
    joined = b" ".join(filter(None, words))
    if not joined:
        return 0
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    last = ends[shingle_words - 1 :] if len(ends) >= shingle_words else ends[-1:]
    first = np.concatenate([[0], ends[: len(last) - 1] + 1])
    spans = zip(first.tolist(), last.tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a string column as ``bigint`` (the 64 bits, taken as a signed number)."""

    @F.arrow_udf("bigint")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [fingerprint(text, shingle_words) for texts in groups_of(batch) for text in texts]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return find(text)


def _mask(start: int, end: int) -> int:
    """Bits from `start` to before `end`, as a signed 64-bit number."""
    value = ((1 << end) - 1) ^ ((1 << start) - 1)
    return value - (1 << 64) if value >> 63 else value


def _ring(max_distance: int) -> list[tuple[int, int]]:
    count = max_distance + 1
    return list(pairwise(round(64 * i / count) for i in range(count + 1)))


def bucket_masks(max_distance: int) -> list[int]:
    """Bits that make up each bucket key; texts within the distance agree on all bits of at least one mask."""
    ring = _ring(max_distance)
    if max_distance < 2:
        return [_mask(*segment) for segment in ring]
    masks = []
    for i in range(len(ring)):
        first, second, third = (ring[(i + k) % len(ring)] for k in range(3))
        halves = [(a, (a + b) // 2) for a, b in (second, third)], [((a + b) // 2, b) for a, b in (second, third)]
        a1, b1, a2, b2 = (_mask(*half) for pair in halves for half in pair)
        masks += [_mask(*first) | x | y for x, y in ((a1, a2), (a1, b1), (a1, b2), (a2, b1), (a2, b2))]
    return masks


def _within(different: np.ndarray, max_distance: int) -> np.ndarray:
    """Which differences pass: first the chain budgets of some place on the ring, then the whole distance."""
    different = different.view(np.uint64)  # counting bits of a signed number would drop its sign first
    segments = [np.bitwise_count(different & np.uint64(_mask(*s) % 2**64)) for s in _ring(max_distance)]
    count = len(segments)
    chains = np.zeros(len(different), bool)
    for i in range(count):
        sums = np.cumsum([segments[(i + k) % count] for k in range(min(3, count))], axis=0)
        chains |= reduce(np.logical_and, [total <= k for k, total in enumerate(sums)])
    near = np.flatnonzero(chains)
    passed = np.zeros(len(different), bool)
    passed[near] = np.bitwise_count(different[near]) <= max_distance
    return passed


def links_in_bucket(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a bucket that the distance connects, one for each reached."""
    left, right = [], []
    waiting = prints
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            one = reached.pop()
            near = _within(waiting ^ one, max_distance)
            found = waiting[near]
            if len(found):
                left.append(np.full(len(found), one))
                right.append(found)
                reached += found.tolist()
                waiting = waiting[~near]
    empty = [np.array([], np.int64)]
    return np.concatenate(left or empty), np.concatenate(right or empty)


def near_links(prints: DataFrame, max_distance: int, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct values of ``print`` within the distance."""
    masks = F.array(*[F.struct(F.lit(i).alias("key"), F.lit(m).cast("bigint").alias("mask")) for i, m in enumerate(bucket_masks(max_distance))])
    keyed = prints.select("print", F.explode(masks).alias("m")).select(
        "print", F.xxhash64("m.key", F.col("print").bitwiseAND(F.col("m.mask"))).alias("bucket")
    )
    # Only buckets of several fingerprints matter, and only the largest need blocks.
    sizes = keyed.groupBy("bucket").count().where("count > 1")
    blocks = F.ceil(F.col("count") / block).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    met = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")),
    )
    # Spark takes the exploded keys for no larger than the fingerprints, and would gather them on the driver.
    dealt = keyed.join(sizes.select("bucket", blocks.alias("blocks")).hint("merge"), "bucket")
    dealt = dealt.select("bucket", F.explode(met).alias("pair"), "print").select("bucket", "pair.*", "print")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns], axis=1)
            rows = rows if rest is None else np.concatenate([rest, rows])
            starts = np.flatnonzero(np.any(rows[1:, :3] != rows[:-1, :3], axis=1)) + 1
            cut = starts[-1] if len(starts) else 0
            yield found(rows[:cut, 3], np.concatenate([[0], starts]))
            rest = rows[cut:]  # the last group may go on in the next batch
        if rest is not None:
            yield found(rest[:, 3], np.array([0, len(rest)]))

    def found(values: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        sizes = np.diff(bounds)
        # Most groups are pairs, which are compared all at once.
        pairs = bounds[:-1][sizes == 2]
        near = pairs[_within(values[pairs] ^ values[pairs + 1], max_distance)]
        links = [(values[near], values[near + 1])]
        for start, size in zip(bounds[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            links.append(links_in_bucket(values[start : start + size], max_distance))
        left, right = (np.concatenate(side) for side in zip(*links, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["a", "b"])

    grouped = dealt.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    return grouped.select(*[F.col(c).cast("bigint") for c in ("bucket", "low", "high", "print")]).mapInArrow(
        link, "a bigint, b bigint"
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, text_col: str = "text"
) -> DataFrame:
    """Per document: ``doc_id``, ``print`` (its fingerprint) and ``component_id`` (the smallest id of its group).

    Documents whose fingerprints differ in at most `max_distance` bits are linked, and groups are
    what links connect. Null, empty and blank texts have fingerprint 0 and are linked like any
    other. Rows without ``doc_id`` belong to groups but never name one, unless all rows of the group
    lack it; then its ``component_id`` is null. All rows stay, repeated ones too. The fingerprints
    are written to the shared checkpoint folder once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    printed = docs.select("doc_id", fingerprints(F.col(text_col), shingle_words).alias("print")).checkpoint()
    distinct = printed.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(distinct.select("print"), max_distance))
    named = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("group")
    )
    ids = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return printed.join(named.join(ids, "group").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest ``doc_id``; all columns stay.

    Every row counts by itself: of rows that share a ``doc_id`` and are near-duplicates one stays, of
    others all. A row without ``doc_id`` stays only if no row of its group has one. The rows are
    written to the shared checkpoint folder once.
    """
    keyed, key = with_row_keys(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(key).alias("key"))
    groups = group_near_duplicates(keyed.select(order.alias("doc_id"), "text"), shingle_words, max_distance)
    others = groups.where("doc_id.key <> component_id.key").select(F.col("doc_id.key").alias(key))
    return keyed.join(others, key, "left_anti").select(docs.columns)
