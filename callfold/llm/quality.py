"""A text quality classifier: logistic regression on hashed word n-grams.

A text is cut into words and runs of signs. Single ones and neighbouring pairs are hashed into a
fixed number of places; a word said twice in a row counts as the same pair whatever the word, so
stuttering texts are known from a few examples. A text is the vector of its hashed counts, scaled to the text's length.
Weights are learned by follow-the-regularised-leader updates, which keep a step size per place and
set places that carry little to exactly zero. Scoring is a sparse dot product.

Training deals a bounded sample of labelled texts over shards, learns on each shard and averages the
weights, so neither the driver nor a task ever holds more than the sample.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfold.llm.pieces import emptying, give_back, groups_of

_TOKENS = re.compile(r"\w+|[^\w\s]+").findall


@dataclass(frozen=True)
class TrainingSettings:
    """`max_rows` bounds the sample; the others are those of the learning method."""

    max_rows: int = 20_000
    shards: int = 4
    bits: int = 18
    epochs: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1


class _Hashes(dict):
    """Hashes of words, remembered up to a limit."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return value


_HASHES = _Hashes()


def ngram_places(text: str, bits: int) -> np.ndarray:
    """The hashed places of a text's words and word pairs, with repeats."""
    words = _TOKENS(text)
    single = np.fromiter(map(_HASHES.__getitem__, words), np.uint32, len(words))
    pairs = (single[:-1] * np.uint32(0x9E3779B1)) ^ (single[1:] * np.uint32(0x85EBCA6B))
    pairs[single[:-1] == single[1:]] = 1
    return np.concatenate([single * np.uint32(0x27D4EB2F), pairs * np.uint32(0xC2B2AE35)]) >> np.uint32(32 - bits)


def scale(n_ngrams: int) -> float:
    """What a single n-gram counts for in a text of this many."""
    return 10.0 / max(n_ngrams, 20)


def learn(texts: Iterable[str], labels: Iterable[int], settings: TrainingSettings) -> np.ndarray:
    """Weights after `epochs` passes over the texts in the order given; the last one is the intercept."""
    size = 1 << settings.bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    rows = []
    for text, label in zip(texts, labels, strict=True):
        places, counts = np.unique(ngram_places(text, settings.bits), return_counts=True)
        rows.append((np.append(places, np.uint32(size)), counts.astype(np.uint32), label))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)

    for _ in range(settings.epochs):
        for places, counts, label in rows:
            values = np.append(counts * scale(counts.sum()), 1.0)
            w = weights(z[places], n[places])
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
            seen = n[places]
            z[places] += gradient - (np.sqrt(seen + gradient**2) - np.sqrt(seen)) / settings.alpha * w
            n[places] = seen + gradient**2
    return weights(z, n)


def train(labelled: DataFrame, settings: TrainingSettings | None = None) -> np.ndarray:
    """Learn from ``text`` and ``label`` (1: good, 0: bad); returns the weights.

    `labelled` should hold at most about `max_rows` rows; `bounded_sample` picks them. Rows with a
    null label are left out, null texts are empty. Without any row all scores are 0.5.
    """
    settings = settings or TrainingSettings()
    rows = labelled.where("label is not null").select("label", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("mix", F.xxhash64("text")).withColumn("shard", F.pmod("mix", F.lit(settings.shards)))

    def fit(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("mix", "ascending"), ("label", "ascending")])
        found = learn((text.as_py() for text in shard["text"]), shard["label"].to_pylist(), settings)
        give_back(_HASHES)
        return pa.table({"weights": [found.astype("<f8").tobytes()], "n": [len(shard)]})

    parts = rows.groupBy("shard").applyInArrow(fit, "weights binary, n bigint").collect()  # one row per shard
    if not parts:
        return np.zeros((1 << settings.bits) + 1)
    order = sorted(parts, key=lambda p: p.weights)
    return np.average([np.frombuffer(p.weights, "<f8") for p in order], axis=0, weights=[p.n for p in order])


def bounded_sample(labels: DataFrame, max_rows: int, key: str = "doc_id") -> DataFrame:
    """About `max_rows` rows of `labels` (all, if there are fewer), chosen by a hash of their key."""
    total = labels.count()
    if total <= max_rows:
        return labels
    return labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < F.lit(int((1 << 30) * max_rows / total)))


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """`docs` with the chance that each whole text is good, between 0 and 1, in `score_col`.

    Null and empty texts get the score of a text without words. An existing `score_col` is replaced;
    all other columns and all rows stay, repeated rows too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # of fixed size, whatever the input
    bits = len(weights).bit_length() - 1

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        w = shared.value
        for batch in emptying(batches, _HASHES):
            found = (ngram_places(text, bits) for texts in groups_of(batch) for text in texts)
            total = np.array([w[-1] + w[places].sum() * scale(len(places)) for places in found])
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))), pa.float64())

    return docs.withColumn(score_col, score(F.col(text_col)))
