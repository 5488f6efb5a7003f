"""Cleaning a corpus of documents in stages, each written before the next begins.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame; `run` applies them to the table
``documents`` of a folder and keeps each stage's result under the shared checkpoint folder.

All stages work on whole texts, take a null text as an empty one, and return an empty table for an
empty one. Repeated rows and rows without ``doc_id`` count as documents of their own. All columns of
the source stay as they are but for ``text`` and ``n_chars``, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callfold.llm import byte_bpe, decontaminate, jobs, personal_data, quality, simhash
from callfold.llm.rows import unused_name
from callfold.session import new_run_tag, shared_root


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    weights = jobs.quality_model(spark.read.parquet(f"{sf_dir}/labels.parquet"), docs)
    score = unused_name(docs, "quality_score")
    return quality.score_quality(docs, weights, score_col=score).where(F.col(score) >= jobs.GOOD_QUALITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=4, max_distance=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.drop_contaminated(docs, items)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked, and ``n_chars`` (if there is one) counted anew."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with ``token_ids``, and ``round_trip``: whether the ids decode to the text again.

    Where the source has columns of these names, the new ones get an underscore.
    """
    ranks = jobs.tokenizer_path("byte_bpe_50k.tiktoken")
    ids, back, whole = (unused_name(docs, name) for name in ("token_ids", "decoded", "round_trip"))
    decoded = byte_bpe.encode_and_decode(docs, ranks, ids_col=ids, bytes_col=back)
    same = F.col(back) == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.withColumn(whole, same).drop(back)


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cleaned and tokenized documents of a folder of tables."""
    folder = f"{shared_root(spark)}/corpus-{new_run_tag()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
