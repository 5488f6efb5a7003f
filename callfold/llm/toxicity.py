"""A toxicity classifier: boosted trees over a few dense features of a text, with calibrated scores.

Features are how dense and how strong the words of a learned lexicon are, how many of them stand near
a word for "you", and the shares of capitals, of emphatic signs and of words written in disguise
("l0ser", "s.c.u.m", "t r a s h"). The lexicon holds words and word beginnings that toxic texts use
far more often than others, so inflected forms are found that no labelled text has.

The labelled texts are split by a hash of the text: one part gives the lexicon, one the trees, and
one the isotonic curve that turns the trees' sums into chances. No part judges what it was made from.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfold.llm.pieces import groups_of
from callfold.llm.rows import unused_name
from callfold.session import ensure_checkpoint_dir

#: Words for the person spoken to, in English, Spanish, French and German.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tú tu te ti tus usted ustedes vos vosotros vous votre vos toi tes ton ta du dich dir dein deine deinen ihr euch euer eure".split()
)

#: Signs that stand for letters in disguised words, each above its letter.
SIGN_LETTERS = str.maketrans("013457@$!€", "oieastasie")

#: Lengths of the word beginnings in the lexicon.
BEGINNINGS = range(4, 9)

#: Words on each side that are near.
NEAR = 5

FEATURES = (
    "lexicon_density", "lexicon_hits", "distinct_hits", "strongest", "weight_density", "disguised_hits",
    "near_second_person", "second_person_density", "capital_letters", "capital_words", "emphatic_signs", "disguised_words", "length",
)

#: What is noted of a word without weight, disguise or person.
ORDINARY = (0.0, False, False)

#: Latin letters, as Latin-1 bytes.
CAPITALS = bytes([*range(65, 91), *range(192, 215), *range(216, 223)])
SMALL_LETTERS = bytes([*range(97, 123), *range(223, 247), *range(248, 256)])

_CHUNKS = re.compile(r"\S+").findall
_EDGES = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»„“”‘’…–—"
_DISGUISED = re.compile(r"[^\W\d_][013457@$!€*]+[^\W\d_]|^[013457@$€](?=[^\W\d_]{3})|^(?:[^\W_][\W_]){2,}[^\W_]$").search
_ADDRESS = re.compile(r"@.*\.|://").search
_SPACED = re.compile(r"(?<!\S)(?:\w[ .*_-]){2,}\w(?!\S)")
_STRETCHED = re.compile(r"(.)\1{2,}")


@dataclass(frozen=True)
class TrainingSettings:
    """`max_rows` bounds the sample of labelled texts, `max_words` the lexicon.

    A lexicon entry is found in at least `min_texts` toxic texts and in `min_share` of them, and is
    `min_odds` times likelier there than in others. `trees` and `depth` are those of the boosting.
    """

    max_rows: int = 20_000
    max_words: int = 20_000
    min_texts: int = 3
    min_share: float = 0.01
    min_odds: float = 6.0
    trees: int = 20
    depth: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Mapping[str, float]
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None
    share: float  # of toxic texts; the score of all texts where trees can't be learned


def plain_word(chunk: str) -> tuple[str, bool]:
    """A word in small letters without signs around it, and whether signs or digits in it stood for letters."""
    word = chunk.strip(_EDGES).lower()
    if word.isalpha():
        return (_STRETCHED.sub(r"\1", word) if len(word) > 3 else word), False
    if not _DISGUISED(word) or _ADDRESS(word):
        return word, False
    return "".join(filter(str.isalpha, word.translate(SIGN_LETTERS))), True


def entries_of(word: str) -> list[str]:
    """The lexicon entries that a word answers to: itself (marked by a stop) and its beginnings."""
    return [word + ".", *(word[:n] for n in BEGINNINGS if n <= len(word))]


class _Words(dict):
    """What is known of each chunk of text, remembered up to a limit: weight, disguised, second person."""

    def __init__(self, lexicon: Mapping[str, float]):
        super().__init__()
        self._weight = lexicon.get
        self._starts = {entry.rstrip(".")[: BEGINNINGS[0]] for entry in lexicon}

    def __missing__(self, chunk: str) -> tuple[float, bool, bool]:
        if len(self) >= 200_000:
            self.clear()
        word, disguised = plain_word(chunk)
        known = word[: BEGINNINGS[0]] in self._starts
        weight = max(self._weight(entry, 0.0) for entry in entries_of(word)) if known else 0.0
        person = word in SECOND_PERSON
        value = self[chunk] = (weight, disguised, person) if weight or disguised or person else ORDINARY
        return value


def _without_gaps(text: str) -> str:
    """The text with words written letter by letter ("t r a s h") put together."""
    return _SPACED.sub(lambda m: "_".join(re.findall(r"\w", m[0])), text)


def features_of(text: str, words: Mapping[str, tuple[float, bool, bool]]) -> list[float]:
    """The numbers named in `FEATURES`."""
    chunks = _CHUNKS(_without_gaps(text))
    n = len(chunks)
    if not n:
        return [0.0] * len(FEATURES)
    noted = [(i, word) for i, word in enumerate(map(words.__getitem__, chunks)) if word is not ORDINARY]
    hits = [(i, weight, disguised) for i, (weight, disguised, _) in noted if weight]
    persons = [i for i, (_, _, person) in noted if person]
    near = sum(bisect_left(persons, i - NEAR) < bisect_right(persons, i + NEAR) for i, _, _ in hits)
    signs = text.encode("latin-1", "ignore")
    capitals = len(signs) - len(signs.translate(None, CAPITALS))
    letters = len(signs) - len(signs.translate(None, CAPITALS + SMALL_LETTERS))
    return [
        len(hits) / n,
        float(len(hits)),
        float(len({chunks[i].lower() for i, _, _ in hits})),
        max((weight for _, weight, _ in hits), default=0.0),
        sum(weight for _, weight, _ in hits) / n,
        float(sum(disguised for _, _, disguised in hits)),
        float(near),
        len(persons) / n,
        capitals / max(letters, 1),
        sum(map(str.isupper, chunks)) / n,
        (text.count("!") + text.count("?")) / n,
        sum(disguised for _, (_, disguised, _) in noted) / n,
        float(np.log1p(n)),
    ]


def features(text: Column, lexicon: Mapping[str, float], df: DataFrame) -> Column:
    """The features of a string column as a vector."""
    shared = df.sparkSession.sparkContext.broadcast(dict(lexicon))  # at most `max_words` entries

    @F.arrow_udf("array<double>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _Words(shared.value)
        for batch in batches:
            yield pa.array([features_of(t, words) for texts in groups_of(batch) for t in texts], pa.list_(pa.float64()))

    return array_to_vector(find(text))


def learn_lexicon(labelled: DataFrame, settings: TrainingSettings) -> dict[str, float]:
    """Words and word beginnings with the logarithm of how much likelier toxic texts are to hold them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                words = {plain_word(chunk)[0] for chunk in set(_CHUNKS(_without_gaps(text)))}
                counts[label].update({entry for word in words if word for entry in entries_of(word)})
            for label, found in counts.items():
                columns = [pa.array(list(found), pa.string()), pa.array([label] * len(found), pa.int32()), pa.array(list(found.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["entry", "label", "n"])

    def texts(label: int) -> Column:
        return F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))

    sizes = {row.label: row["count"] for row in labelled.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    found = labelled.select("text", "label").mapInArrow(count, "entry string, label int, n bigint")
    found = found.groupBy("entry").agg(texts(1).alias("toxic"), texts(0).alias("clean")).where(F.col("toxic") >= max(settings.min_texts, settings.min_share * toxic))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    strong = found.withColumn("odds", odds).where(F.col("odds") >= float(np.log(settings.min_odds)))
    strongest = strong.orderBy(F.desc("odds"), "entry").limit(settings.max_words)
    return {row.entry: row.odds for row in strongest.select("entry", "odds").collect()}


def train(labelled: DataFrame, settings: TrainingSettings | None = None) -> ToxicityModel:
    """Learn from ``text`` and ``label`` (1: toxic, 0: not).

    `labelled` should hold at most about `max_rows` rows; they are written to the shared checkpoint
    folder once. Rows with a null label are left out, null texts are empty. Where one of the labels
    is missing, all scores are the share of toxic texts (0 without any text).
    """
    settings = settings or TrainingSettings()
    ensure_checkpoint_dir(labelled.sparkSession)
    rows = labelled.where("label is not null").select(F.col("label").cast("int").alias("label"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(10))).checkpoint()
    lexicon = learn_lexicon(rows.where("part < 4"), settings)
    dense = rows.where("part >= 4").select("part", "label", features(F.col("text"), lexicon, rows).alias("features")).checkpoint()
    n, *seen = dense.agg(F.count(F.lit(1)), *[F.count_if((F.col("label") == y) & p) for y in (0, 1) for p in (F.col("part") < 8, F.col("part") >= 8)]).first()
    if not all(seen):
        toxic, total = rows.agg(F.sum("label"), F.count(F.lit(1))).first()
        return ToxicityModel(lexicon, None, None, toxic / total if total else 0.0)
    boosting = GBTClassifier(maxIter=settings.trees, maxDepth=settings.depth, seed=1)
    trees = boosting.fit(dense.where("part < 8").select("label", "features"))
    judged = trees.transform(dense.where("part >= 8")).select("label", vector_to_array("probability")[1].alias("raw"))
    curve = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(judged)
    return ToxicityModel(lexicon, trees, curve, (seen[2] + seen[3]) / n)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """`docs` with the chance that each whole text is toxic, between 0 and 1, in `score_col`.

    Null and empty texts get the score of a text without words. An existing `score_col` is replaced;
    all other columns and all rows stay, repeated rows too.
    """
    dense, raw, score = (unused_name(docs, name) for name in ("toxicity_features", "toxicity_raw", "toxicity_score"))
    names = [c for c in docs.columns if c.lower() != score_col.lower()]
    if model.trees is None:
        return docs.select(*names, F.lit(model.share).alias(score_col))
    probability = unused_name(docs, "toxicity_probability")
    trees = model.trees.copy().setFeaturesCol(dense).setProbabilityCol(probability).setRawPredictionCol("").setPredictionCol("")
    curve = model.curve.copy().setFeaturesCol(raw).setPredictionCol(score)
    judged = trees.transform(docs.withColumn(dense, features(F.col(text_col), model.lexicon, docs)))
    judged = judged.withColumn(raw, vector_to_array(probability)[1])
    return curve.transform(judged).select(*names, F.col(score).alias(score_col))
