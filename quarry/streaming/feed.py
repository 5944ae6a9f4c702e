"""Structured Streaming jobs over the post feed.

* :func:`land_stream` appends every arriving micro-batch as its own folder of
  JSON-line files. Progress lives in the checkpoint. Each batch is written to
  a hidden staging folder and then renamed to ``batch=<id>`` in one step, so
  readers never see a partial batch; a batch replayed after a restart finds
  its folder already in place and writes nothing, so nothing is lost or
  doubled.
* :func:`annotate_stream` runs the sentence annotation on every micro-batch
  and publishes it the same way.
* :func:`keyword_window_counts` counts keyword mentions per keyword and
  event-time window with a watermark, in update mode; each batch's updated
  counts are published the same way, and :func:`latest_counts` reads the
  final count of every window back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.operators.posts import annotate_posts, keyword_mentions

# JSON times keep their microseconds; Spark's default writes milliseconds.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def read_feed_stream(spark: SparkSession, path: str, schema: StructType,
                     files_per_batch: int | None = None) -> DataFrame:
    """Stream the parquet files arriving under ``path`` (oldest first)."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def _publish_once(batch: DataFrame, root: str, batch_id: int, fmt: str) -> None:
    """Write ``batch`` as ``root/batch=<id>`` unless that folder exists already.

    The files go to a uniquely named folder under ``root/_staging`` first and
    are moved into place with one directory rename.
    """
    spark = batch.sparkSession
    jvm = spark.sparkContext._jvm
    final = jvm.org.apache.hadoop.fs.Path(f"{root}/batch={batch_id}")
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(final):
        return
    staging = f"{root}/_staging/batch={batch_id}-{uuid.uuid4().hex}"
    options = JSON_TIMES if fmt == "json" else {}
    batch.write.format(fmt).options(**options).save(staging)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), final):
        raise RuntimeError(f"could not publish batch {batch_id} under {root}")


def _trigger(writer, interval: str, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)


def land_stream(stream: DataFrame, out_dir: str, checkpoint: str, interval: str = "2 seconds",
                available_now: bool = False) -> StreamingQuery:
    """Write each micro-batch as JSON lines into ``out_dir/batch=<id>``."""
    root = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _publish_once(batch, root, batch_id, "json")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, interval, available_now).start()


def read_landed(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The landed feed as one table (the batch folder column dropped)."""
    return spark.read.schema(schema).options(**JSON_TIMES).json(out_dir).drop("batch")


def keyword_window_counts(stream: DataFrame, keywords: list[str], out_dir: str,
                          checkpoint: str, window: str = "1 minute",
                          lateness: str = "2 hours", interval: str = "2 seconds",
                          available_now: bool = False) -> StreamingQuery:
    """Running mention counts per keyword and event-time window.

    Rows later than ``lateness`` behind the newest event time seen may be
    dropped once their window's state is evicted; within it they are counted.
    """
    mentions = keyword_mentions(stream, keywords, duration="1 second") \
        .withColumnRenamed("window_start", "event_second")
    counts = (mentions.withWatermark("event_second", lateness)
              .groupBy("keyword", F.window("event_second", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("mentions"))
              .select("keyword", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "mentions"))
    root = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _publish_once(batch, root, batch_id, "parquet")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, interval, available_now).start()


def annotate_stream(stream: DataFrame, gazetteer: dict[str, str], lexicon_words: DataFrame,
                    out_dir: str, checkpoint: str, interval: str = "2 seconds",
                    available_now: bool = False) -> StreamingQuery:
    """Annotate the feed as it arrives: each micro-batch goes through the batch
    annotation job (sentences, tags, sentiment), which reads the lexicon anew,
    and is published as ``out_dir/batch=<id>`` parquet."""
    root = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _publish_once(annotate_posts(batch, gazetteer, lexicon_words), root, batch_id, "parquet")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, interval, available_now).start()


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final count of every (keyword, window): the value of its latest update."""
    updates = spark.read.parquet(out_dir)
    return updates.groupBy("keyword", "window_start").agg(
        F.max_by("window_end", "batch").alias("window_end"),
        F.max_by("mentions", "batch").alias("mentions"))
