"""Stretches of a text that repeat with a period: "a b c a b c a b c", found by exact convolution.

A run is a stretch of consecutive words whose smallest period (words that far apart are equal) fits
into it three times or more, and that no neighbouring word extends. Runs are found at dyadic scales.
At each scale the text is cut into blocks, and a run whose period is between one and two blocks long
holds a block that occurs again that far on. Where a block occurs in the window after it follows
from its squared differences with the window: their sum is zero exactly there. The sums of all
places come from one convolution by a number-theoretic transform, in whole numbers without rounding.
Each distance found seeds a stretch, which is extended to both sides as far as its period holds.

Blocks with a word that doesn't come back within the window can't occur again and aren't convolved,
nor are blocks well inside a run that is already known. Time grows with the text's length times the
square of its logarithm, whatever the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime one above a multiple of 2**27, so it has roots of unity for every length up to that, and one of its generators.
MODULUS, GENERATOR = np.uint64(2_013_265_921), 31

#: Numbers that are transformed at once.
BATCH = 1 << 19


class Run(NamedTuple):
    start: int
    length: int
    period: int


@lru_cache(maxsize=128)
def _powers(length: int, backwards: bool) -> np.ndarray:
    """Powers 0 to `length` / 2 - 1 of a root of unity of this order, or of its inverse."""
    modulus = int(MODULUS)
    root = pow(GENERATOR, (modulus - 1) // length * (-1 if backwards else 1), modulus)
    powers = np.ones(1, np.uint64)
    while len(powers) < length // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), modulus)) % MODULUS])
    return powers


def _transform(rows: np.ndarray, backwards: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row, in place; its values come in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        total = (left + right) % MODULUS
        right[...] = (left + (MODULUS - right)) % MODULUS * _powers(2 * half, backwards) % MODULUS
        left[...] = total
        half //= 2
    return rows


def _restore(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms these are, in place."""
    half = 1
    while half < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        turned = right * _powers(2 * half, True) % MODULUS
        right[...] = (left + (MODULUS - turned)) % MODULUS
        left[...] = (left + turned) % MODULUS
        half *= 2
    return rows * np.uint64(pow(rows.shape[1], -1, int(MODULUS))) % MODULUS


def occurrences(numbers: np.ndarray, at: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks occur again: starts (from `at`) and distances from 1 to 2 * `block` - 1.

    `numbers` are words as small numbers, followed by at least 2 * `block` that no block holds. The
    sums are taken modulo a prime: no occurrence is missed, and extending a seed shows a false one.
    """
    words = numbers[at[:, None] + np.arange(3 * block)].astype(np.uint64)
    windows = np.zeros((len(at), 4 * block), np.uint64)
    windows[:, : 3 * block] = words
    blocks = np.zeros_like(windows)
    blocks[:, :block] = words[:, :block]
    products = _restore(_transform(windows) * _transform(blocks, backwards=True) % MODULUS)[:, : 2 * block]
    squares = np.zeros((len(at), 3 * block + 1), np.uint64)
    np.cumsum(words * words % MODULUS, axis=1, out=squares[:, 1:])
    places = squares[:, block:-1] - squares[:, : 2 * block]
    row, distance = np.nonzero((places + squares[:, block : block + 1] + 2 * (MODULUS - products)) % MODULUS == 0)
    again = distance > 0
    return at[row[again]], distance[again]


class _Stretches:
    """How far two places of a sequence agree, by comparing stretches of 1, 2, 4, ... words."""

    def __init__(self, numbers: np.ndarray, longest: int):
        self._names = [numbers]  # equal numbers stand for equal stretches
        while 2 << (len(self._names) - 1) <= longest:
            last, size = self._names[-1].astype(np.int64), 1 << (len(self._names) - 1)
            pairs = last[:-size] * (len(numbers) + 1) + last[size:]
            self._names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))

    def agree(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """Equal words from `left` and `right` on (`step` 1), or before them (`step` -1); `left` < `right`."""
        total = np.zeros(len(left), np.int64)
        for level in range(len(self._names) - 1, -1, -1):
            names, size = self._names[level], 1 << level
            a, b = (p + total if step > 0 else p - total - size for p in (left, right))
            inside = np.flatnonzero((a >= 0) & (b < len(names)))
            same = inside[names[a[inside]] == names[b[inside]]]
            total[same] += size
        return total


def _joined(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts (words as numbers) one after the other, each followed by a number of its own, and their starts."""
    starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    _, numbers = np.unique(np.concatenate([*texts, np.zeros(len(texts), np.int64)]), return_inverse=True)
    joined = np.empty(starts[-1], np.int64)
    joined[starts[1:] - 1] = numbers.max(initial=0) + 1 + np.arange(len(texts))
    joined[np.delete(np.arange(len(joined)), starts[1:] - 1)] = numbers[: len(joined) - len(texts)]
    return joined, starts


def _scales(longest: int, least: int) -> list[int]:
    """Block lengths: the first serves all shorter periods too, the last a third of the longest text."""
    first = 1 << (least // 3).bit_length() - 1
    return [first] + [first << k for k in range(1, 64) if 3 * (first << k) <= longest]


def _movable(joined: np.ndarray, scales: list[int]) -> dict[int, np.ndarray]:
    """By scale, the starts of blocks whose words all come back within the window."""
    order = np.argsort(joined, kind="stable")
    gaps = np.full(len(joined), len(joined))
    gaps[order[:-1]] = np.where(joined[order[1:]] == joined[order[:-1]], np.diff(order), len(joined))
    far, found, size = gaps, {}, 1
    for block in scales:
        far = far[: len(far) // (block // size) * (block // size)].reshape(-1, block // size).max(axis=1)
        found[block], size = np.flatnonzero(far < 2 * block) * block, block
    return found


def runs_of(texts: Sequence[Sequence[bytes]], least: int = 24) -> list[list[Run]]:
    """Each text's runs of at least `least` words, by start and then by period."""
    if least < 3:
        raise ValueError("a run has three words at least")
    found: list[list[Run]] = [[] for _ in texts]
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    long = [i for i, words in enumerate(texts) if len(words) >= least]
    coded = [np.fromiter(map(numbers.__getitem__, texts[i]), np.int64, len(texts[i])) for i in long]
    if not long:
        return found
    joined, starts = _joined(coded)
    blocks = np.concatenate(list(_movable(joined, _scales(max(map(len, coded)), least)).values()))
    kept = np.unique(np.searchsorted(starts, blocks, "right") - 1)  # the others have no run
    if not len(kept):
        return found
    joined, starts = _joined([coded[i] for i in kept])
    longest = int(np.diff(starts).max()) - 1
    scales = _scales(longest, least)
    padded = np.concatenate([joined, np.full(3 * scales[-1], joined.max() + 1)])
    stretches = _Stretches(joined.astype(np.int32), longest)
    known: dict[tuple[int, int], int] = {}
    for block, at in _movable(joined, scales).items():
        if known:
            ends = np.zeros(len(joined), np.int64)
            for start, end in known:
                ends[start] = max(ends[start], end)
            at = at[np.maximum.accumulate(ends)[at] < at + 3 * block]
        rows = max(1, BATCH // (4 * block))
        for part in range(0, len(at), rows):
            place, period = occurrences(padded, at[part : part + rows], block)
            start = place - stretches.agree(place, place + period, -1)
            end = place + period + stretches.agree(place, place + period, 1)
            enough = end - start >= np.maximum(least, 3 * period)
            for key in zip(start[enough].tolist(), end[enough].tolist(), period[enough].tolist(), strict=True):
                known[key[:2]] = min(known.get(key[:2], key[2]), key[2])
    for (start, end), period in sorted(known.items(), key=lambda item: (item[0][0], item[1])):
        text = int(np.searchsorted(starts, start, "right")) - 1
        found[long[kept[text]]].append(Run(start - int(starts[text]), end - start, period))
    return found


def collapse(words: Sequence[bytes], runs: Sequence[Run]) -> bytes:
    """The words, joined by spaces, without those that a run repeats: of each run its first period stays."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        change[run.start + run.period] += 1
        change[run.start + run.length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_repeats(
    docs: DataFrame, text_col: str = "text", runs_col: str = "runs", collapsed_col: str = "collapsed", least: int = 24
) -> DataFrame:
    """`docs` with each whole text's runs in `runs_col` and the text without repeats in `collapsed_col`.

    Words are what ASCII white space separates. Runs are records of ``start`` (a word's number, from
    0), ``length`` and ``period``, in words, by start and then by period. `collapsed_col` holds the
    remaining words joined by single spaces. Null and empty texts have no runs and collapse to an
    empty text. Existing columns of these names are replaced; all other columns and all rows stay,
    repeated rows too.
    """

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:binary>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            runs, collapsed, group, size = [], [], [], 0
            for value in batch:
                text = value.as_py() or b""
                group.append(text.split())
                size += len(text)
                if size > 1_000_000 or len(runs) + len(group) == len(batch):
                    found = runs_of(group, least)
                    runs += [[run._asdict() for run in of_text] for of_text in found]
                    collapsed += map(collapse, group, found)
                    group, size = [], 0
            yield pa.StructArray.from_arrays(
                [pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.binary())], ["runs", "collapsed"]
            )

    both = find(F.col(text_col).cast("binary"))
    names = [c for c in docs.columns if c.lower() not in (runs_col.lower(), collapsed_col.lower())]
    found = docs.select(*names, both.alias("__repeats"))
    return found.select(
        *names, F.col("__repeats.runs").alias(runs_col), F.col("__repeats.collapsed").cast("string").alias(collapsed_col)
    )
