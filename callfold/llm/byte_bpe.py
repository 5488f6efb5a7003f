"""Byte-level BPE encoding and decoding with a published rank file.

A text is cut by the tokenizer's split pattern, and each piece is merged on its own. Merging keeps
a segment tree over the piece's byte positions: a leaf holds the rank of the pair that starts at
that byte, and every inner node the smallest rank below it, ties going to the left. The root is the
next merge. A merge changes three leaves (the merged pair, its right half and the live neighbour on
the left), so it costs a logarithmic number of node updates instead of a rescan of the piece.

Results equal those of the tiktoken library for the same ranks and pattern, without special tokens.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfold.llm.pieces import PieceTable, emptying, groups_of, list_column
from callfold.llm.rows import unused_name

#: How the rank files of this kind cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Children of a node of the segment tree. Wide nodes make a short word's tree one level high.
FAN_OUT = 16

#: Texts of ASCII and the letters of Latin-1, and the split pattern for them alone. Python's own
#: patterns know no classes like \p{L}, but are faster.
PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*").fullmatch
SPLIT_PLAIN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[^\sA-Za-zÀ-ÖØ-öø-ÿ0-9]+|\s+(?!\S)|\s+"
).findall
SPLIT = regex.compile(SPLIT_PATTERN).findall


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class ByteBpe:
    """Merges pieces of text by rank; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._never = max(ranks.values()) + 1  # the rank of pairs that don't merge
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.pieces = PieceTable(lambda new: [array("i", self.merge(piece.encode())).tobytes() for piece in new])

    def merge(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        ranks, rank_of, n = self.ranks, self.ranks.get, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        after = list(range(1, n + 2))  # where the token that starts here ends
        before = list(range(-1, n))  # where the token on the left starts
        # A node holds rank * n + position, so the smallest value is the leftmost smallest rank.
        never = self._never
        none = never * n
        leaves = [rank_of(piece[i : i + 2], never) * n + i for i in range(n - 1)]
        leaves.append(none)
        upper, below = [], leaves  # the levels between the leaves and the root
        while len(below) > FAN_OUT:
            below = [min(below[i : i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)]
            upper.append(below)
        root = min(below)
        while root < none:
            at = left = root % n
            gone = after[at]
            end = after[at] = after[gone]
            leaves[gone] = none
            if end < n:
                before[end] = at
                leaves[at] = rank_of(piece[at : after[end]], never) * n + at
            else:
                leaves[at] = none
            if at:
                left = before[at]
                leaves[left] = rank_of(piece[left:end], never) * n + left
            below = leaves
            for level in upper:
                left, at, gone = left // FAN_OUT, at // FAN_OUT, gone // FAN_OUT
                level[gone] = min(below[gone * FAN_OUT : (gone + 1) * FAN_OUT])
                if left != gone:
                    level[left] = min(below[left * FAN_OUT : (left + 1) * FAN_OUT])
                    level[at] = min(below[at * FAN_OUT : (at + 1) * FAN_OUT])
                below = level
            root = min(below)

        ids, start = [], 0
        while start < n:
            ids.append(ranks[piece[start : after[start]]])
            start = after[start]
        return ids

    def encode_batch(self, texts: Sequence[str]) -> list[bytes]:
        """Token ids (as int32 bytes) of whole texts."""
        return self.pieces.encode_batch((SPLIT_PLAIN if PLAIN(text) else SPLIT)(text) for text in texts)

    def decode(self, ids: Sequence[int | None] | None) -> bytes | None:
        """The bytes of a list of ids; None for None and for lists with an id that isn't in the vocabulary."""
        if ids is None:
            return None
        try:
            return b"".join(map(self.token_bytes.__getitem__, ids))
        except KeyError:
            return None


@lru_cache(maxsize=2)
def _loaded(path: str) -> ByteBpe:
    return ByteBpe(read_ranks(path))


def token_ids(text: Column, ranks_path: str) -> Column:
    """The token ids of a string column, as ``array<int>``."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _loaded(ranks_path)
        for batch in emptying(batches, bpe.pieces):
            for texts in groups_of(batch):
                yield list_column(bpe.encode_batch(texts))

    return encode(text)


def token_bytes(ids: Column, ranks_path: str) -> Column:
    """The bytes that a column of token-id lists stands for, as ``binary``."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _loaded(ranks_path)
        for batch in batches:
            rows = (row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else None for row in batch)
            yield pa.array([bpe.decode(row) for row in rows], pa.binary())

    return decode(ids)


def encode_texts(
    docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids"
) -> DataFrame:
    """`docs` with each whole text's token ids in `ids_col`.

    A null or empty text has an empty list. An existing column named `ids_col` is replaced; all
    other columns and all rows stay, repeated rows too. An empty table gives an empty table.
    `ranks_path` must be readable in every Python worker.
    """
    return docs.withColumn(ids_col, token_ids(F.col(text_col), ranks_path))


def encode_and_decode(
    docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids", bytes_col: str = "decoded"
) -> DataFrame:
    """`encode_texts` and then `decode_tokens`, by the same Python worker instead of one for each.

    Both columns are new or replaced; a null or empty text has an empty list and no bytes.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _loaded(ranks_path)
        for batch in emptying(batches, bpe.pieces):
            for texts in groups_of(batch):
                ids = bpe.encode_batch(texts)
                decoded = pa.array([bpe.decode(memoryview(row).cast("i").tolist()) for row in ids], pa.binary())
                yield pa.StructArray.from_arrays([list_column(ids), decoded], ["ids", "decoded"])

    names = [c for c in docs.columns if c.lower() not in (ids_col.lower(), bytes_col.lower())]
    both = unused_name(docs, "converted")
    found = docs.select(*names, convert(F.col(text_col)).alias(both))
    return found.select(*names, F.col(f"{both}.ids").alias(ids_col), F.col(f"{both}.decoded").alias(bytes_col))


def decode_tokens(df: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """`df` with the bytes of each id list in `bytes_col`: UTF-8 text again, if the ids came from one.

    Null lists, and lists with a null or unknown id, give null. An existing `bytes_col` is replaced.
    """
    return df.withColumn(bytes_col, token_bytes(F.col(ids_col), ranks_path))
