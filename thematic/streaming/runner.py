"""Starting a landing-folder stream and folding it into a stored result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def landing_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (those matching ``file_glob``) as a stream, oldest first."""
    reader = (spark.readStream.schema(schema)
              .option("pathGlobFilter", file_glob)
              .option("latestFirst", "false")
              # By default, files a week older than the newest one seen are never read.
              .option("maxFileAge", "36500d"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def start(source: DataFrame, fold: Callable[[DataFrame, int], None], checkpoint: str,
          until_caught_up: bool = True, every: str = "1 minute") -> StreamingQuery:
    """Run ``fold(batch, batch_id)`` for every micro-batch of ``source``.

    With ``until_caught_up`` the query consumes everything available and stops
    (``availableNow``); otherwise it keeps running on a ``every`` trigger.
    """
    writer = source.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime=every)
    return writer.start()


def run_until_caught_up(source: DataFrame, fold: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Consume everything available, then return; restarting resumes from ``checkpoint``."""
    start(source, fold, checkpoint).awaitTermination()


def table_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stored Parquet table as a stream, whether it is one file or a folder of files.

    A single file is streamed from its folder with a file-name filter; a folder
    is streamed as is, so files landing in it later arrive as new batches.
    """
    files = spark.read.schema(schema).parquet(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        folder = path.rstrip("/").rsplit("/", 1)[0]
        return landing_stream(spark, folder, schema, name, files_per_batch)
    return landing_stream(spark, path, schema, "*", files_per_batch)
