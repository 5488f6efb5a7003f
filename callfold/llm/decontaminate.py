"""Benchmark passages in documents: exact runs of an item's words, found by a prefix-filtered join.

An item is cut into windows of consecutive words (a short item is one window), and a window is a set
of shingles: runs of a few words with their places in the window. A document holds the window only
if it holds every one of its shingles, so for an exact match one shingle suffices as the prefix.
Counting the items' shingles over all documents orders them by rarity, and each window is joined on
its rarest one. A meeting must leave room for the whole window before and after the shingle (length
and position), and is then verified word by word.

Documents are scanned twice, for the counts and for the meetings. A scan looks words up in a bit
table of fixed size, so what is sent to the tasks never grows with the benchmark; false hits of the
table only cost a row that the join drops.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callfold.llm.pieces import emptying, groups_of
from callfold.llm.rows import with_row_keys
from callfold.session import ensure_checkpoint_dir

#: Words are runs of digits, letters a-z (capitals lowered) and anything outside ASCII.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

#: Consecutive words of a shingle; windows of fewer words have a shorter one.
SHINGLE = 3

#: Bits of the table of shingles (4 MB).
TABLE_BITS = 25

_HIT = "array<struct<shingle:bigint,at:int,first:int,words:string>>"


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


class _Hashes(dict):
    """64-bit numbers for words, remembered up to a limit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[word] = crc32(word) << 32 | crc32(word, 0x9E3779B9)
        return value


_HASHES = _Hashes()


def shingles_of(words: Sequence[bytes], length: int) -> np.ndarray:
    """A number for each run of `length` words."""
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    count = len(words) - length + 1
    out = np.full(max(count, 0), length, np.uint64)
    for k in range(length if count > 0 else 0):
        out = (out ^ hashes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows of all items: ``words`` (joined by spaces), ``shingles``, ``length``, ``items``."""

    @F.arrow_udf("array<struct<words:string,shingles:array<bigint>,length:int>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("words", pa.string()), ("shingles", pa.list_(pa.int64())), ("length", pa.int32())])
        for batch in batches:
            rows = []
            for text in chain.from_iterable(groups_of(batch)):
                words = words_of(text)
                runs = {b" ".join(words[i : i + window]): i for i in range(max(1, len(words) - window + 1))}
                parts = [(run, words[i : i + window]) for run, i in runs.items() if run]
                rows.append(
                    [
                        {"words": run.decode(), "shingles": shingles_of(w, min(SHINGLE, len(w))).tolist(), "length": len(w)}
                        for run, w in parts
                    ]
                )
            yield pa.array(rows, pa.list_(kind))

    cuts = items.select("item_id", F.explode(cut("text")).alias("w")).select("item_id", "w.*").distinct()
    return cuts


def _scan(docs: DataFrame, shingles: DataFrame, window: int, count_only: bool) -> DataFrame:
    """Where documents hold one of `shingles` (column ``shingle``, and ``length`` in words).

    With `count_only`: ``shingle`` and ``n``, how often each was met in a batch. Otherwise one row per
    document: ``doc_id``, ``n_words`` and ``hits``, each with the words around it.
    """
    size = 1 << TABLE_BITS
    # Each task fills a table of fixed size; their union is one too.
    places = shingles.select(F.pmod("shingle", F.lit(size)).cast("int").alias("place"), "length").distinct()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, lengths = np.zeros(size, bool), set()
        for batch in batches:
            table[batch.column("place").to_numpy()] = True
            lengths.update(batch.column("length").to_pylist())
        if lengths:
            yield pa.RecordBatch.from_pydict({"bits": [np.packbits(table).tobytes()], "lengths": [sorted(lengths)]})

    filled = places.coalesce(8).mapInArrow(fill, "bits binary, lengths array<bigint>").toLocalIterator()
    bits, lengths = np.zeros(size // 8, np.uint8), set()
    for part in filled:
        bits |= np.frombuffer(part.bits, np.uint8)
        lengths.update(part.lengths)
    table = docs.sparkSession.sparkContext.broadcast((bits, sorted(lengths)))

    def met(words: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        bits, lengths = table.value
        for length in lengths:
            found = shingles_of(words, length)
            place = found & (size - 1)
            at = np.flatnonzero(bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1)
            if len(at):
                yield length, at, found[at]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in emptying(batches, _HASHES):
            for texts in groups_of(batch.column("text")):
                found = [shingles for text in texts for _, _, shingles in met(words_of(text))]
                if found:
                    values, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n)], ["shingle", "n"])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("first", pa.int32()), ("words", pa.string())])
        for batch in emptying(batches, _HASHES):
            ids = batch.column("doc_id")
            done = 0
            for texts in groups_of(batch.column("text")):
                n_words, hits = [], []
                for text in texts:
                    words = words_of(text)
                    n_words.append(len(words))
                    rows = []
                    for length, places, shingles in met(words):
                        for at, shingle in zip(places.tolist(), shingles.tolist(), strict=True):
                            first = max(0, at - window + length)
                            around = b" ".join(words[first : at + window]).decode()
                            rows.append({"shingle": shingle, "at": at, "first": first, "words": around})
                    hits.append(rows)
                part = ids.slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [part, pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(kind))], ["doc_id", "n_words", "hits"]
                )

    if count_only:
        return docs.select("text").mapInArrow(count, "shingle bigint, n bigint")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, hits {_HIT}"
    return docs.select("doc_id", "text").mapInArrow(locate, schema)


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside item windows), ``item_ids`` found.

    `docs` has ``doc_id`` and ``text``, `items` has ``item_id`` and ``text``; other columns are left
    out. Null and empty texts have no words, and items without words are never found. Rows that
    share a ``doc_id`` must be one document. ``item_ids`` are sorted as strings; items with equal
    texts are found together, a null ``item_id`` is left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = item_windows(items, window).checkpoint()
    placed = windows.select("words", "length", F.posexplode("shingles").alias("offset", "shingle")).distinct()
    known = placed.select("shingle", F.least("length", F.lit(SHINGLE)).alias("length")).distinct()
    common = _scan(docs, known, window, count_only=True).groupBy("shingle").agg(F.sum("n").alias("n"))
    # A shingle that no document holds rules its windows out.
    rarest = F.row_number().over(Window.partitionBy("words").orderBy(F.coalesce("n", F.lit(0)), "shingle", "offset"))
    prefixes = placed.join(common, "shingle", "left").withColumn("order", rarest).where("order = 1 and n > 0")
    prefixes = prefixes.select("words", "length", "offset", "shingle").checkpoint()
    joined_on = prefixes.select("shingle", F.least("length", F.lit(SHINGLE)).alias("length")).distinct()

    scanned = _scan(docs, joined_on, window, count_only=False).checkpoint()
    hits = scanned.select("doc_id", F.explode("hits").alias("hit")).select(
        "doc_id", "hit.shingle", "hit.at", "hit.first", F.split("hit.words", " ").alias("around")
    )
    start = F.col("at") - F.col("offset")
    same = F.array_join(F.slice("around", start - F.col("first") + 1, F.col("length")), " ") == F.col("words")
    found = hits.join(prefixes, "shingle").where((start >= F.col("first")) & F.when(start >= F.col("first"), same))
    found = found.select("doc_id", start.alias("start"), (start + F.col("length")).alias("end"), "words").checkpoint()

    reached = F.max("end").over(Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    spans = found.select("doc_id", "start", "end").distinct().withColumn("reached", F.coalesce(reached, F.lit(0)))
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached"))
    covered = spans.groupBy("doc_id").agg(F.sum(new).alias("n_hit"))
    named = found.select("doc_id", "words").distinct().join(windows.select("words", "item_id"), "words")
    named = named.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    out = scanned.select("doc_id", "n_words").join(covered, "doc_id", "left").join(named, "doc_id", "left")
    return out.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """`docs` without the rows that hold a window of an item, whatever their ``doc_id``; all columns stay.

    The rows are written to the shared checkpoint folder once.
    """
    keyed, key = with_row_keys(docs)
    found = find_passages(keyed.select(F.col(key).alias("doc_id"), "text"), items, window)
    return keyed.join(found.where("n_hit > 0").select(F.col("doc_id").alias(key)), key, "left_anti").select(docs.columns)
