"""A bounded table of encoded text pieces, shared by the tokenizing operators.

Words repeat, so a task encodes each distinct piece of text once and looks the rest up. The table
lives in the Python worker and forgets rare pieces when it reaches its limit; that costs time, never
results.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa


class PieceTable:
    """Encodes texts given as lists of pieces; `encode_many` turns distinct pieces into bytes objects."""

    def __init__(self, encode_many: Callable[[Sequence[str]], Iterable[bytes]], limit: int = 200_000):
        self._encode_many = encode_many
        self._limit = limit
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def clear(self) -> None:
        self._known, self._older = {}, {}

    def encode_batch(self, texts: Iterable[Sequence[str]]) -> list[bytes]:
        """The encoded pieces of each text, joined. All new pieces of the batch are encoded in one call."""
        texts = list(texts)
        distinct = set(chain.from_iterable(texts))
        new = distinct.difference(self._known)
        if len(self._known) + len(new) > self._limit:
            # Pieces that come again soon are taken over from the older table, the others forgotten.
            self._known, self._older, new = {}, self._known, distinct
        if new:
            kept = {piece: self._older[piece] for piece in new if piece in self._older}
            self._known.update(kept)
            new = list(new.difference(kept))
            self._known.update(zip(new, self._encode_many(new), strict=True))
        known = self._known.__getitem__
        return [b"".join(map(known, pieces)) for pieces in texts]


def give_back(*tables: dict | PieceTable) -> None:
    """Empty the tables and return the worker's free memory to the machine."""
    for table in tables:
        table.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it, and needs it
    if trim:
        trim(0)


def emptying[Batch](batches: Iterable[Batch], *tables: dict | PieceTable) -> Iterator[Batch]:
    """The batches of a task; the tables are emptied after the last one.

    Python workers outlive their tasks, and would otherwise keep the words of each operator that ran.
    """
    try:
        yield from batches
    finally:
        give_back(*tables)


def groups_of(array: pa.Array, max_bytes: int = 1_000_000) -> Iterable[list[str]]:
    """The texts of a string column (null: empty) in groups of about `max_bytes`, never splitting a text."""
    group: list[str] = []
    size = 0
    for value in array:
        text = value.as_py() or ""
        group.append(text)
        size += len(text)
        if size >= max_bytes:
            yield group
            group, size = [], 0
    if group:
        yield group


def list_column(rows: Sequence[bytes], dtype: np.dtype | type = np.int32) -> pa.Array:
    """A list column whose rows are the numbers stored in `rows`, without making Python numbers."""
    width = np.dtype(dtype).itemsize
    offsets = np.zeros(len(rows) + 1, np.int64)
    np.cumsum([len(r) // width for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(rows), dtype)))
