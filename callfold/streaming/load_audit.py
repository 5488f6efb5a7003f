"""The bot-session load audit, kept current while session files keep arriving.

The source folder is read incrementally as a file stream. A running global
aggregate holds the two counts in the stream's state; each micro-batch
publishes the current counts as a new folder of the counts table. Progress and
state live in the checkpoint folder, so a restart resumes where the last run
stopped: rows are neither counted twice nor missed, and late or out-of-order
rows still count because nothing expires.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callfold.operators.filters import calendar_range
from callfold.session import new_run_tag, shared_root


@dataclass(frozen=True)
class StreamLocations:
    checkpoint: str
    table: str


def stream_locations(spark: SparkSession, source: str, name: str, *params: object, table: str = "counts") -> StreamLocations:
    """Stable folders for one stream: the same source and parameters resume the same state."""
    key = hashlib.sha1("|".join([source, *map(str, params)]).encode()).hexdigest()[:16]
    base = f"{shared_root(spark)}/streams/{name}/{key}"
    return StreamLocations(checkpoint=f"{base}/checkpoint", table=f"{base}/{table}")


def stream_source(spark: SparkSession, source: str, schema: T.StructType) -> tuple[str, str | None]:
    """The folder to watch and an optional file-name filter.

    A table stored as a folder of files is watched as is; a table stored as one
    file is watched through its folder, filtered to that file's name.
    """
    path = source.rstrip("/")
    table = spark.read.schema(schema).parquet(path)
    # One row names the file it came from, so the file list never has to reach Python;
    # only an empty table falls back to listing its files.
    first = table.select(F.input_file_name().alias("file")).limit(1).collect()
    files = [first[0]["file"]] if first else table.inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(path.split("://")[-1])
    if single:
        folder, _, name = path.rpartition("/")
        return folder or "/", name
    return path, None


def running_load_audit(stream: DataFrame, column: str, year: int, month: int) -> DataFrame:
    """Streaming aggregate: all rows so far, and those dated in one calendar month."""
    in_month = calendar_range(stream, column, [year], month)
    return stream.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(in_month).alias("month_rows"))


def start_load_audit_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    column: str = "conversation_start_datetime",
    year: int = 2026,
    month: int = 2,
    locations: StreamLocations | None = None,
    files_per_batch: int = 1000,
    available_now: bool = True,
):
    """Start the stream; returns the running query and where it publishes.

    With `available_now` the stream processes every file present and stops,
    which suits scheduled runs; otherwise it keeps watching the source. Each
    micro-batch takes up to `files_per_batch` new files, so a backlog is worked
    off in a few large batches rather than one per file.
    """
    locations = locations or stream_locations(spark, source, "load_audit", column, year, month)
    folder, name_filter = stream_source(spark, source, schema)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if name_filter is not None:
        reader = reader.option("pathGlobFilter", name_filter)
    stream = reader.parquet(folder)
    counts = running_load_audit(stream, column, year, month)
    table = locations.table

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{table}/epoch={epoch_id}/run={new_run_tag()}")

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", locations.checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), locations


def read_running_counts(spark: SparkSession, table: str) -> DataFrame:
    """The latest published counts (one run of the newest epoch); zeros if no file has arrived yet.

    Epochs are told apart by their folders' names, so only the newest one is read.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in store.listStatus(path)] if store.exists(path) else []
    epochs = [int(name.partition("=")[2]) for name in names if name.startswith("epoch=")]
    if not epochs:
        return spark.range(1).select(*[F.lit(0).cast("bigint").alias(c) for c in ("total_rows", "month_rows")])
    published = spark.read.parquet(f"{table}/epoch={max(epochs)}")
    latest = published.agg(F.max("run")).first()[0]
    return published.where(F.col("run") == latest).select("total_rows", "month_rows")
