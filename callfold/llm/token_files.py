"""Token ids of documents in compressed binary files that can be read document by document.

Format of a file: zstandard frames that don't depend on each other, each with a checksum of its own
and holding the ids (little-endian unsigned 32-bit) of consecutive documents; then one frame with
the file's index, two numbers per document: its id and where its ids end in the uncompressed data;
then the seek table of zstandard's seekable format, which lists every frame's sizes and XXH64
checksum. A reader takes the table from the file's end, the index from the last frame, and then
decompresses only the frames of the documents it wants. `zstd -d` reads the files too.

Documents lie in ascending order of their ids, within a file and over the files of a dataset. Each
task writes a file of its own under a new name, and the dataset's list of files names those of the
tasks that succeeded, so a repeated task leaves a stray file but never wrong or double documents.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain, count, islice, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel
from xxhash import xxh64_intdigest

from callfold.llm.pieces import groups_of

#: Uncompressed bytes after which a frame is closed; a longer document has a frame of its own.
FRAME_BYTES = 1 << 18

#: Of the seekable format: the skippable frame's number, the footer's number, checksums present.
SKIPPABLE, SEEKABLE, WITH_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80

#: Stands for a null document id in a file's index.
NO_ID = -(1 << 63)

#: The white space at which texts are cut before encoding; the tokenizer drops it and never joins over it.
WORDS = re.compile(r"[^\t-\r ]+").findall

#: How tokenizers of this kind cut texts: into letters, single digits and signs, in lower case.
LETTERS_OR_SIGNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": LETTERS_OR_SIGNS}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}

#: Texts of ASCII and the letters of Latin-1, and `LETTERS_OR_SIGNS` or a line end for them in lower case.
PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*").fullmatch
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+|\n").findall


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes one file from documents given in order."""

    def __init__(self, stream):
        self._stream = stream
        self._zstd = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True)
        self._frames: list[tuple[int, int, int]] = []
        self._open: list[bytes] = []
        self._waiting = 0
        self._index: list[int] = []
        self.size = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._open.append(ids)
        self._waiting += len(ids)
        self.size += len(ids)
        self._index += NO_ID if doc_id is None else doc_id, self.size
        if self._waiting >= FRAME_BYTES:
            self._frame(b"".join(self._open))
            self._open, self._waiting = [], 0

    def _frame(self, data: bytes) -> None:
        packed = self._zstd.compress(data)
        self._stream.write(packed)
        self._frames.append((len(packed), len(data), _checksum(data)))

    def close(self) -> None:
        if self._open:
            self._frame(b"".join(self._open))
        self._frame(np.array(self._index, "<i8").tobytes())
        table = b"".join(struct.pack("<III", *frame) for frame in self._frames)
        table += struct.pack("<IBI", len(self._frames), WITH_CHECKSUMS, SEEKABLE)
        self._stream.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class FrameReader:
    """Reads documents from one file, decompressing only the frames that hold them."""

    def __init__(self, stream, size: int):
        self._stream = stream
        count, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE or flags != WITH_CHECKSUMS:
            raise ValueError("not a token file, or cut off")
        frames = np.frombuffer(self._at(size - 9 - 12 * count, 12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self._packed_at = np.concatenate([[0], np.cumsum(frames[:, 0])])
        self._at_byte = np.concatenate([[0], np.cumsum(frames[:, 1])])
        self._sums = frames[:, 2]
        index = np.frombuffer(self._read_frame(count - 1), "<i8").reshape(-1, 2)
        self.doc_ids = index[:, 0]
        self._ends = index[:, 1]
        self._starts = np.concatenate([[0], self._ends[:-1]])
        self._last: tuple[int, bytes] = (-1, b"")

    def _at(self, start: int, length: int) -> bytes:
        self._stream.seek(int(start))
        return self._stream.read(int(length))

    def _read_frame(self, frame: int) -> bytes:
        packed = self._at(self._packed_at[frame], self._packed_at[frame + 1] - self._packed_at[frame])
        data = zstandard.ZstdDecompressor().decompress(packed)
        if _checksum(data) != self._sums[frame]:
            raise ValueError(f"frame {frame} doesn't match its checksum")
        return data

    def documents(self, wanted: Collection[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """Document id, bytes before it in this file, and its ids; of all documents or of those wanted."""
        places = range(len(self.doc_ids))
        if wanted is not None:
            places = np.flatnonzero(np.isin(self.doc_ids, list(wanted))).tolist()
        for i in places:
            start, end = int(self._starts[i]), int(self._ends[i])
            data = b""
            if end > start:
                # Frames end where documents do, so one frame holds the whole document.
                frame = int(np.searchsorted(self._at_byte, start, "right")) - 1
                if self._last[0] != frame:
                    self._last = frame, self._read_frame(frame)
                data = self._last[1][start - self._at_byte[frame] : end - self._at_byte[frame]]
            yield None if self.doc_ids[i] == NO_ID else int(self.doc_ids[i]), start, data


def _gather(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of `ids` with these starts and lengths, joined."""
    ends = np.cumsum(lengths)
    return ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class IdTable:
    """Token ids of pieces of text, each distinct piece encoded once.

    `encode_new` gets a list of distinct pieces and returns their ids, joined, and how many each has.
    The table forgets all pieces when it has more than `limit`; that costs time, never results.
    """

    def __init__(self, encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 300_000):
        self._encode_new = encode_new
        self._limit = limit
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = defaultdict(count().__next__)  # a new piece gets the next number
        self._ids, self._lengths = np.array([], "<u4"), np.array([], np.int64)

    def look_up(self, pieces: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, joined, and how many each piece has."""
        if len(self._numbers) > self._limit:
            self._forget()
        known = len(self._numbers)
        numbers = np.fromiter(map(self._numbers.__getitem__, pieces), np.int64)
        if len(self._numbers) > known:
            ids, lengths = self._encode_new(list(islice(self._numbers, known, None)))
            self._ids, self._lengths = np.concatenate([self._ids, ids]), np.concatenate([self._lengths, lengths])
        lengths = self._lengths[numbers]
        return _gather(self._ids, (np.cumsum(self._lengths) - self._lengths)[numbers], lengths), lengths


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word of a text once.

    If the tokenizer ignores case and cuts texts by `LETTERS_OR_SIGNS`, words of ASCII and Latin
    letters are put in lower case and cut here, and only the merging of their parts is left to the
    library. All other words, and those with one of the tokenizer's added tokens, go to it as they are.
    """

    def __init__(self, tokenizer_path: str):
        # Spark runs a task on every core already; the library's own threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._merger = Tokenizer(self._tokenizer.model)
        self._merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        with open(tokenizer_path, "rb") as file:
            rules = json.load(file)
        self._added = [token["content"] for token in rules["added_tokens"]]
        # The ids of parts merged in one call are told apart by the suffix that ends each part.
        suffix, tokens = rules["model"].get("end_of_word_suffix"), self._tokenizer.get_vocab()
        self._cuts = (rules["normalizer"], rules["pre_tokenizer"]) == (NORMALIZER, PRE_TOKENIZER)
        self._cuts = self._cuts and bool(suffix) and all(c in tokens and c + suffix in tokens for c in ByteLevel.alphabet())
        if self._cuts:
            self._is_last = np.zeros(max(tokens.values()) + 1, bool)
            self._is_last[[number for token, number in tokens.items() if token.endswith(suffix)]] = True
            (self._line_end,) = self._merger.encode("\n").ids
        self._parts = IdTable(self._merge)
        self._table = IdTable(self._encode_new)

    def _is_plain(self, text: str) -> bool:
        return self._cuts and PLAIN(text) is not None and not any(token in text for token in self._added)

    def _words(self, text: str) -> list[str]:
        """The words of a text: plain ones in lower case, others as they are after a space."""
        if self._is_plain(text):
            return text.lower().split()
        return [word.lower() if self._is_plain(word) else f" {word}" for word in WORDS(text)]

    def _merge(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        (found,) = self._merger.encode_batch_fast([parts], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        return ids, np.diff(np.flatnonzero(self._is_last[ids]), prepend=-1)

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        other = np.array([word[0] == " " for word in words])
        ids, _ = self._parts.look_up(PARTS("".join([f"{word}\n" for word in words if word[0] != " "])))
        ends = ids == self._line_end if self._cuts else np.array([], bool)  # no word has a line end in it
        lengths = np.zeros(len(words), np.int64)
        lengths[~other] = np.diff(np.flatnonzero(ends), prepend=-1) - 1
        ids = ids[~ends]
        if other.any():
            # Without offsets into the text, which take time.
            found = self._tokenizer.encode_batch_fast([word[1:] for word in words if word[0] == " "], add_special_tokens=False)
            lengths[other] = [len(one.ids) for one in found]
            starts = np.zeros(len(words), np.int64)
            for some, first in (~other, 0), (other, len(ids)):
                starts[some] = first + np.cumsum(lengths[some]) - lengths[some]
            ids = _gather(np.concatenate([ids, *[np.array(one.ids, "<u4") for one in found]]), starts, lengths)
        return ids, lengths

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Token ids (as unsigned 32-bit numbers) of whole texts."""
        counts = []

        def words() -> Iterator[list[str]]:  # one text at a time, so that its words are still in the processor's cache
            for text in texts:
                found = self._words(text)
                counts.append(len(found))
                yield found

        ids, lengths = self._table.look_up(chain.from_iterable(words()))
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts, dtype=np.int64)] * 4
        data = ids.tobytes()
        return [data[start:end] for start, end in pairwise([0, *ends.tolist()])]


_encoder = lru_cache(maxsize=2)(WordEncoder)


def encode_words(texts: Sequence[str], tokenizer_path: str) -> list[bytes]:
    """Token ids (as unsigned 32-bit numbers) of whole texts, each distinct word encoded once."""
    return _encoder(tokenizer_path).encode(texts)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text, append `end_id`, and write the dataset to the new folder `path`.

    `docs` has ``doc_id`` (bigint) and ``text``; other columns are left out. Null and empty texts
    have the end id alone. Rows without an id come first; repeated ids keep all their rows, ordered
    by text. An empty table gives a dataset without files. The tokenizer must drop white space and
    not join words over it. `path` must be a folder that all executors share.
    """
    folder = path.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.ids.zst"
        writer = None
        count = 0
        for batch in batches:
            doc_ids = iter(batch.column("doc_id").to_pylist())
            for texts in groups_of(batch.column("text")):
                if writer is None:
                    store, root = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
                    store.create_dir(f"{root}/ids")
                    stream = store.open_output_stream(f"{root}/ids/{name}", compression=None)
                    writer = FrameWriter(stream)
                for ids in encode_words(texts, tokenizer_path):
                    writer.add(next(doc_ids), ids + end_id.to_bytes(4, "little"))
                    count += 1
        if writer is not None:
            writer.close()
            stream.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [TaskContext.get().partitionId()], "file": [name], "n_docs": [count], "n_ids": [writer.size // 4]}
            )

    text_order = F.xxhash64("text")
    ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id"), text_order)
    ordered = ordered.sortWithinPartitions("doc_id", text_order, "text")
    files = ordered.mapInArrow(write, "part bigint, file string, n_docs bigint, n_ids bigint")
    files.write.parquet(f"{folder}/files.parquet")


def read_token_files(spark: SparkSession, path: str, doc_ids: Collection[int] | None = None) -> DataFrame:
    """The documents of a dataset: ``doc_id``, ``start`` (ids of all documents before it), ``ids``.

    ``ids`` is binary, four little-endian bytes per id. With `doc_ids`, only those documents are
    decompressed and returned. Each file is read by a task of its own.
    """
    folder = path.rstrip("/")
    files = spark.read.parquet(f"{folder}/files.parquet").orderBy("part").collect()  # one row per file
    before = accumulate((f.n_ids for f in files), initial=0)
    listed = [(f.file, start) for f, start in zip(files, before, strict=False)]
    wanted = None if doc_ids is None else frozenset(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "ids"]
        for batch in batches:
            for row in batch.to_pylist():
                store, root = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
                name = f"{root}/ids/{row['file']}"
                with store.open_input_file(name) as stream:
                    rows, size = [], 0
                    for doc_id, at, ids in FrameReader(stream, stream.size()).documents(wanted):
                        rows.append((doc_id, row["start"] + at // 4, ids))
                        size += len(ids)
                        if size > 8_000_000 or len(rows) == 10_000:
                            yield _batch(rows, names)
                            rows, size = [], 0
                    if rows:
                        yield _batch(rows, names)

    parts = spark.createDataFrame(listed, "file string, start bigint").repartition(max(1, len(listed)))
    return parts.mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
