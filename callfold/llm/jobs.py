"""The corpus operators applied to a folder of tables, one function of (spark, root) per job.

Each job runs its operator on a whole table and returns one row per document (or conversation or
query) with digests of the operator's outputs, so runs can be compared without moving the texts.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callfold.llm import (
    byte_bpe,
    chat,
    decontaminate,
    katz,
    neighbours,
    personal_data,
    quality,
    repeats,
    simhash,
    token_counts,
    token_files,
    toxicity,
    whitening,
)
from callfold.session import new_run_tag, shared_root

#: Documents that score less are of low quality.
GOOD_QUALITY = 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of plain identifiers, then all spans.

    ``n_email`` to ``n_phone`` and ``base_sha256`` cover plain identifiers; ``spans`` and
    ``n_disguised`` also those found only after rewriting.
    """
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    plain = F.filter("personal_data", lambda s: s["plain"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [counted(kind) for kind in personal_data.KINDS]
    disguised = (F.size("personal_data") - F.size(plain)).cast("bigint").alias("n_disguised")
    spans = listed(F.col("personal_data")).alias("spans")
    return found.select("doc_id", *counts, _digest(listed(plain)).alias("base_sha256"), spans, disguised)


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document by the byte-level BPE vocabulary, and the bytes they decode to, as digests."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.encode_and_decode(_table(spark, root, "documents").select("doc_id", "text"), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _digest(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _remainder(divisor: int) -> Column:
    """A fixed share of the documents: the CRC-32 of the id as text, by its remainder."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def quality_model(labels: DataFrame, docs: DataFrame, settings: quality.TrainingSettings | None = None) -> np.ndarray:
    """Weights learned from a bounded sample of the labelled documents outside the held-out quarter."""
    settings = settings or quality.TrainingSettings()
    usable = labels.where("quality is not null and doc_id is not null").where(_remainder(4) != 2)
    sample = quality.bounded_sample(usable.select("doc_id", F.col("quality").alias("label")), settings.max_rows)
    # At most `max_rows` pairs of numbers, whatever the number of documents.
    return quality.train(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), settings)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; a held-out quarter takes no part in learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(_table(spark, root, "labels"), docs))
    return scored.select(
        "doc_id",
        F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"),
    )


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words that lie inside ten-word passages of benchmark items, and the items found."""
    found = decontaminate.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _digest(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group: four-word shingles, at most four bits apart."""
    groups = simhash.group_near_duplicates(_table(spark, root, "documents"), shingle_words=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors, by cosine, of every fiftieth vector."""
    vectors = _table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    queries = vectors.where(F.col("vec_id") % 50 == 0)
    return neighbours.search(vectors, queries, k=5)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability by a word-pair model learned from four fifths of them.

    ``base_score`` is that of a smoothed single-word model, for comparison.
    """
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(5) == 1, F.lit(False))
    return katz.score_documents(docs.withColumn("held_out", held_out))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and whether it exceeds 4,096 tokens."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_path("piece_bpe_32k.model"), 4096).drop("text")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation formatted for training and read back from the formatted text, as digests."""
    back = chat.read_conversations(chat.format_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        _digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        _digest(F.col("loss_text")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens written to binary files in order of document id, and read back from them."""
    path = f"{shared_root(spark)}/token-files-{new_run_tag()}"
    docs = _table(spark, root, "documents")
    token_files.write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document's runs of repeated words: how many, the one repeated most often, and digests.

    ``collapsed_sha256`` is that of the text with each run cut to its first period.
    """
    found = repeats.find_repeats(docs.select("doc_id", "text"))

    def ranked(run: Column) -> Column:
        exponent = (run["length"] / run["period"]).alias("exponent")
        return F.struct(exponent, (-run["start"]).alias("start"), (-run["period"]).alias("period"), run["length"].alias("length"))

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("best", F.array_max(F.transform("runs", ranked)))
    return best.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.floor(F.col("best.length") * 1000 / -F.col("best.period")).alias("exponent_milli"),
        _digest(F.array_join(lines, "")).alias("runs_sha256"),
        _digest(F.col("collapsed")).alias("collapsed_sha256"),
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document; a held-out fifth takes no part in learning."""
    settings = toxicity.TrainingSettings()
    docs = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").where("toxic is not null and doc_id is not null").where(_remainder(5) != 0)
    sample = quality.bounded_sample(labels.select("doc_id", F.col("toxic").alias("label")), settings.max_rows)
    # At most `max_rows` pairs of numbers, whatever the number of documents.
    model = toxicity.train(docs.join(F.broadcast(sample), "doc_id"), settings)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def whitened_vectors(spark: SparkSession, root: str, components: int = 32) -> DataFrame:
    """Every vector's whitened components, one row each, with the share of the variance that a component explains."""
    vectors = _table(spark, root, "embeddings").select("vec_id", whitening.fixed_point("embedding", 64, 1_000_000).alias("vector"))
    vectors = vectors.where("vector is not null")
    model = whitening.learn(vectors)
    error = whitening.identity_error(vectors, model, components)
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances[:components]]).cast("array<double>")
    rows = whitening.whiten(vectors, model, components).where("whitened is not null")
    return rows.select("vec_id", F.col("deviation").cast("bigint").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
