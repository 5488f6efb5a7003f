"""Scoring texts by a word-pair model with Katz backoff.

A pair seen in training has its Good-Turing discounted relative frequency. An unseen pair backs off to
the word's own probability, times a weight of the word before it, chosen so that the probabilities
of all words after any word sum to exactly 1. Single words are discounted alike, and what that frees
goes to unknown words. Each word before, and the text as a whole, has one count more than was seen, so
something is left for the unseen even where no count is small enough for a discount.

Pair counts are as large as the corpus, so nothing is gathered in one place. The texts are stored once
as blocks of word numbers. Each block sends the distinct words and pairs it holds, already counted, to
the tasks that own their share of the keys, and gets back the totals over all blocks: `exchange`.
A key takes one entry per block however frequent it is, so no word makes a task large. Keys are 64-bit
hashes. Of all blocks that hold a pair, the first one is told so; it alone adds the pair to the sums
over what follows a word, which go through a last exchange and give the backoff weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from callfold.llm.pieces import groups_of
from callfold.session import new_run_tag, shared_root

#: Counts above this aren't discounted.
LARGEST_DISCOUNTED = 5

#: Text characters of a block, and entries that a task sums up at once.
BLOCK_CHARS, TASK_ENTRIES = 6_000_000, 2_000_000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")
_START, _END = np.uint64(1), np.uint64(2)


class _Hashes(dict):
    """64-bit numbers for words, remembered up to a limit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[word] = xxh64_intdigest(word)
        return value


_HASHES = _Hashes()


def _pack(keys: np.ndarray) -> bytes:
    """Ascending keys as differences, byte plane by byte plane, which compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64)[:, 0], dtype=np.uint64)


def discounts(n: np.ndarray) -> np.ndarray:
    """What a count r is multiplied by, for r from 0 on; `n[r]` is how many things were seen r times.

    These are Good-Turing estimates. Where one isn't between 0 and 1, as happens when few things were
    seen or when whole texts repeat, half a count is taken off instead.
    """
    r = np.arange(1, LARGEST_DISCOUNTED + 1)
    n = n.astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = (LARGEST_DISCOUNTED + 1) * n[-1] / n[1]
        found = ((r + 1) * n[2:] / (r * n[1:-1]) - rest) / (1 - rest)
    return np.concatenate([[0.0], np.where((found > 0) & (found < 1), found, (r - 0.5) / r)])


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts < len(factors), factors[np.minimum(counts, len(factors) - 1)], 1.0)


def _blocks(docs: DataFrame) -> DataFrame:
    """The texts as blocks of word numbers; a block's words are listed by ascending hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            ids, held, done = batch.column("doc_id"), batch.column("held_out"), 0
            for texts in groups_of(batch.column("text"), BLOCK_CHARS):
                hashes, lengths = [], []
                for text in texts:
                    words = [w for w in text.encode().translate(_LOWER).split(b" ") if w]
                    hashes.append(np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words)))
                    hashes.append(np.array([_END]))
                    lengths.append(len(words) + 1)
                words, places = np.unique(np.concatenate(hashes), return_inverse=True)
                row = {
                    "block": [TaskContext.get().partitionId() << 32 | number],
                    "doc_ids": [ids.slice(done, len(texts)).to_pylist()],
                    "held_out": [held.slice(done, len(texts)).to_pylist()],
                    "lengths": [lengths],
                    "tokens": [places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()],
                    "words": [_pack(words)],
                }
                yield pa.RecordBatch.from_pydict(row)
                done += len(texts)
                number += 1

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        cut, "block bigint, doc_ids array<bigint>, held_out array<boolean>, lengths array<bigint>, tokens binary, words binary"
    )


class Block:
    """One stored block: its words, and its tokens as pairs of places in the list of words."""

    def __init__(self, row: dict):
        self.words = _unpack(row["words"])
        self.lengths = np.array(row["lengths"])
        self.tokens = np.ascontiguousarray(np.frombuffer(row["tokens"], np.uint8).reshape(4, -1).T).view("<u4")[:, 0]
        self.trains = np.repeat(~np.array(row["held_out"], bool), self.lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths
        before = np.roll(self.tokens, 1)
        before[self.starts] = len(self.words)  # the place after the last word stands for a text's start
        keys = np.append(self.words, _START)[before] * np.uint64(0x9E3779B97F4A7C15)
        keys = (keys ^ (keys >> np.uint64(31))) + self.words[self.tokens]
        keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        self.before = before
        self.pairs, self._first, self.pair_of = np.unique(keys ^ (keys >> np.uint64(27)), return_index=True, return_inverse=True)
        self.history, self.follower = before[self._first], self.tokens[self._first]

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.tokens[self.trains], minlength=len(self.words))

    def pair_counts(self) -> np.ndarray:
        return np.bincount(self.pair_of[self.trains], minlength=len(self.pairs))


def exchange(asks: DataFrame) -> DataFrame:
    """Sums per key over all blocks, given back to each block in the order of its keys.

    `asks`: ``block``, ``share`` (of the keys), ``keys`` and ``values`` (doubles). Result: ``block`` and
    ``answers``, by share: ``sums``, and ``first``, which marks each key in one block only.
    """

    def add(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        keys = [_unpack(k) for k in rows["keys"].to_pylist()]
        sizes = np.cumsum([len(k) for k in keys])[:-1]
        values = np.concatenate([np.frombuffer(v) for v in rows["values"].to_pylist()])
        _, firsts, places = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        first = np.zeros(len(values), bool)
        first[firsts] = True
        sums = np.bincount(places, values)[places]
        columns = {
            "block": rows["block"],
            "share": rows["share"],
            "sums": pa.array([part.tobytes() for part in np.split(sums, sizes)], pa.binary()),
            "first": pa.array([part.tobytes() for part in np.split(first, sizes)], pa.binary()),
        }
        return pa.table(columns)

    found = asks.groupBy("share").applyInArrow(add, "block bigint, share bigint, sums binary, first binary")
    return found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("share", "sums", "first"))).alias("answers"))


def _answers(answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.frombuffer(b"".join(a[name] for a in answers), kind) for name, kind in (("sums", float), ("first", bool)))


def _shares(block: int, keys: np.ndarray, values: np.ndarray, bits: int, offset: int = 0) -> Iterator[dict]:
    """Ascending keys and their values, cut by the keys' highest `bits` bits."""
    bounds = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
    for share, (k, v) in enumerate(zip(np.split(keys, bounds), np.split(values, bounds), strict=True)):
        if len(k):
            yield {"block": block, "share": offset + share, "keys": _pack(k), "values": v.astype(float).tobytes()}


_ASKS = "block bigint, share bigint, keys binary, values binary"


def _each_block(df: DataFrame, work: Callable[[dict], Iterator[dict]], schema: str) -> DataFrame:
    """Run `work` on one row at a time and return its rows."""
    kind = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                for row in work(batch.slice(i, 1).to_pylist()[0]):
                    yield pa.RecordBatch.from_pylist([row], kind)

    return df.mapInArrow(run, schema)


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of whole texts by a model of those whose ``held_out`` isn't true.

    `docs` has ``doc_id`` (bigint), ``text`` and ``held_out``; other columns are left out. Returns
    these per row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens`` (all training tokens), ``base_score`` (single words, each count
    raised by a half) and ``score``. Null and empty texts are an end alone. Repeated rows each count.
    Without training texts all scores are 0. Tables in between lie under the shared checkpoint folder.
    """
    spark = docs.sparkSession
    folder = f"{shared_root(spark)}/katz-{new_run_tag()}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.withColumn("held_out", F.coalesce("held_out", F.lit(False)))
    blocks = stored(_blocks(docs), "blocks")
    entries = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    bits = max(0, int(entries // TASK_ENTRIES).bit_length())

    def ask(row: dict) -> Iterator[dict]:
        block = Block(row)
        yield from _shares(row["block"], block.pairs, block.pair_counts(), bits)
        yield from _shares(row["block"], block.words, block.word_counts(), max(0, bits - 3), 1 << bits)

    counts = stored(exchange(_each_block(blocks, ask, _ASKS)), "counts")
    told = blocks.join(counts, "block")

    def tally(row: dict) -> Iterator[dict]:
        out = {}
        for kind, wanted in (("pair", False), ("word", True)):
            sums, first = _answers([a for a in row["answers"] if (a["share"] >= 1 << bits) == wanted])
            seen = sums[first].astype(np.int64)
            out[f"{kind}_n"] = np.bincount(seen[seen <= LARGEST_DISCOUNTED + 1], minlength=LARGEST_DISCOUNTED + 2).tolist()
        yield out | {"total": int(seen.sum()), "types": int((seen > 0).sum())}

    width = range(LARGEST_DISCOUNTED + 2)
    tallies = _each_block(counts, tally, "pair_n array<bigint>, word_n array<bigint>, total bigint, types bigint")
    trained = blocks.select(F.explode("held_out").alias("held")).where("not held").count()
    sums = tallies.agg(
        *[F.sum(F.col(f"{kind}_n")[r]).alias(f"{kind}_{r}") for kind in ("pair", "word") for r in width],
        F.sum("total").alias("total"),
        F.sum("types").alias("types"),
    ).first()
    total, types = sums.total or 0, sums.types or 0
    pair_factors, word_factors = (
        discounts(np.array([sums[f"{kind}_{r}"] or 0 for r in width])) for kind in ("pair", "word")
    )
    n = np.array([sums[f"word_{r}"] or 0 for r in width[:-1]])
    unknown = (float((n * width[:-1] * (1 - word_factors)).sum()) + 1) / (total + 1)

    def score(row: dict) -> Iterator[dict]:
        """Scores without the backoff weights, where those are missing, and what this block adds to their sums."""
        block = Block(row)
        pairs, first = _answers([a for a in row["answers"] if a["share"] < 1 << bits])
        words, _ = _answers([a for a in row["answers"] if a["share"] >= 1 << bits])
        pairs, words = pairs.astype(np.int64), words.astype(np.int64)
        chance = np.where(words > 0, discounted(words, word_factors) / (total + 1), unknown)
        before = np.append(words, trained)  # how often each word, or a text's start, came before another
        kept = discounted(pairs, pair_factors)
        seen = pairs > 0
        logs = np.log10(np.where(seen, kept / (before[block.history] + 1), chance[block.follower]))
        base = np.log10((words + 0.5) / (total + 0.5 * (types + 1)))

        own = first & seen
        size = len(before)
        left = np.bincount(block.history[own], (pairs - kept)[own], size)
        after = np.bincount(block.history[own], chance[block.follower[own]], size)
        missing = np.flatnonzero(~seen[block.pair_of] & (before[block.before] > 0))
        sent = after > 0
        sent[block.before[missing]] = True
        order = np.argsort(np.append(block.words, _START))
        order = order[sent[order]]
        place = np.zeros(size, np.int64)
        place[order] = np.arange(len(order))

        def by_text(values: np.ndarray) -> list:
            return np.add.reduceat(values, block.starts).tolist()

        yield {
            **{name: row[name] for name in ("block", "doc_ids", "held_out", "lengths")},
            "n_known": by_text((words > 0)[block.tokens].astype(np.int64)),
            "base_score": by_text(base[block.tokens]),
            "score": by_text(logs[block.pair_of]),
            "histories": _pack(np.append(block.words, _START)[order]),
            "left": left[order].tobytes(),
            "after": after[order].tobytes(),
            "missing_text": np.searchsorted(block.starts, missing, "right").astype("<i4").tobytes(),
            "missing_history": place[block.before[missing]].astype("<i4").tobytes(),
            "missing_seen": before[block.before[missing]].astype("<i8").tobytes(),
        }

    per_text = "doc_ids array<bigint>, held_out array<boolean>, lengths array<bigint>, n_known array<bigint>, base_score array<double>, score array<double>"
    sums_of = "histories binary, left binary, after binary"
    missing = "missing_text binary, missing_history binary, missing_seen binary"
    scored = stored(_each_block(told, score, f"block bigint, {per_text}, {sums_of}, {missing}"), "scored")
    few = max(0, bits - 2)

    def ask_histories(row: dict) -> Iterator[dict]:
        keys = _unpack(row["histories"])
        yield from _shares(row["block"], keys, np.frombuffer(row["left"]), few)
        yield from _shares(row["block"], keys, np.frombuffer(row["after"]), few, 1 << few)

    def finish(row: dict) -> Iterator[dict]:
        left, _ = _answers([a for a in row["answers"] or () if a["share"] < 1 << few])
        after, _ = _answers([a for a in row["answers"] or () if a["share"] >= 1 << few])
        text, history, seen = (
            np.frombuffer(row[f"missing_{name}"], kind) for name, kind in (("text", "<i4"), ("history", "<i4"), ("seen", "<i8"))
        )
        weights = np.log10((left[history] + 1) / (seen + 1) / (1 - after[history])) if len(text) else np.array([])
        added = np.bincount(text, weights, len(row["lengths"]) + 1)[1:]
        scores = (np.array(row["score"]) + added).tolist()
        columns = (row["doc_ids"], row["held_out"], row["lengths"], row["n_known"], row["base_score"], scores)
        names = ("doc_id", "held_out", "n_tokens", "n_known", "base_score", "score")
        yield {"texts": [dict(zip(names, text, strict=True)) for text in zip(*columns, strict=True)]}

    histories = exchange(_each_block(scored.select("block", "histories", "left", "after"), ask_histories, _ASKS))
    last = scored.drop("histories", "left", "after").join(histories, "block", "left")
    one = "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,base_score:double,score:double"
    texts = _each_block(last, finish, f"texts array<struct<{one}>>").select(F.explode("texts").alias("t")).select("t.*")
    return texts.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
