"""Token counts of whole texts by a SentencePiece BPE model.

Most words of a text are tokens of their own. When the model is loaded, every vocabulary string is
encoded alone; those that come back as one token are proven to count as one wherever they stand as
a word. Texts are cut into words, known words are counted directly, and only the rest is merged.

Cutting is exact if no vocabulary string continues over a space mark, since merges then never cross
a word's start. That is checked on the vocabulary too; a model for which it doesn't hold, or which
rewrites texts before merging, counts each text in one piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from callfold.llm.pieces import groups_of

SPACE_MARK = "▁"


class TokenCounter:
    """Counts tokens as the model's own library does, without begin and end tokens."""

    def __init__(self, model_path: str, limit: int = 600_000):
        with open(model_path, "rb") as file:
            proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        self._model = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self._limit = limit
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        rules = proto.normalizer_spec
        strings = [p.piece for p in proto.pieces if p.type == kinds.NORMAL]
        self.cuts_words = (
            proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
            and (rules.name, rules.add_dummy_prefix, rules.remove_extra_whitespaces) == ("identity", True, False)
            and not any(p.type == kinds.USER_DEFINED for p in proto.pieces)
            and not any(SPACE_MARK in s.lstrip(SPACE_MARK) for s in strings)
            and SPACE_MARK in strings
        )
        # The library puts one space mark before every text, which here is the word's own.
        words = [s[1:].replace(SPACE_MARK, " ") for s in strings if s[0] == SPACE_MARK and len(s) > 1]
        self.whole_tokens = {w for w, n in zip(words, self._merged(words), strict=True) if n == 1}
        self.whole_tokens.add("")  # a lone space mark, which the library can't be given as a text
        self._known = dict.fromkeys(self.whole_tokens, 1)

    def _merged(self, texts: Sequence[str]) -> list[int]:
        return [len(ids) for ids in self._model.encode(list(texts), num_threads=1)]

    def _words(self, text: str) -> list[str]:
        """The words of a text without the one space before each; further spaces belong to the next word."""
        text = text.replace(SPACE_MARK, " ")
        if "  " not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        return [word[1:] for word in re.findall(" +[^ ]*", " " + text)]

    def count(self, text: str) -> int:
        if not text:
            return 0
        if not self.cuts_words:
            return self._merged([text])[0]
        words = self._words(text)
        new = list(set(words).difference(self._known))
        if new:
            if len(self._known) + len(new) > self._limit:
                self._known = dict.fromkeys(self.whole_tokens, 1)
                new = list(set(words).difference(self._known))
            self._known.update(zip(new, self._merged(new), strict=True))
        return sum(map(self._known.__getitem__, words))


@lru_cache(maxsize=2)
def _loaded(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column, model_path: str) -> Column:
    """The number of tokens of a string column, as ``bigint``; 0 for null and empty texts."""

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _loaded(model_path)
        for batch in batches:
            yield pa.array([counter.count(text) for texts in groups_of(batch) for text in texts], pa.int64())

    return count(text)


def count_tokens(
    docs: DataFrame, model_path: str, max_tokens: int = 4096, text_col: str = "text"
) -> DataFrame:
    """`docs` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than `max_tokens` tokens).

    Null and empty texts have 0 bytes and 0 tokens. Columns of these three names are replaced, all
    others stay, as do all rows, repeated ones too. An empty table gives an empty table.
    """
    return (
        docs.withColumn("n_bytes", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint"))
        .withColumn("n_tokens", token_count(F.col(text_col), model_path))
        .withColumn("over_limit", F.col("n_tokens") > max_tokens)
    )
