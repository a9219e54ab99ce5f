"""The order feed as a stream of raw message values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_trade_stream(spark: SparkSession, source: str, kind: str = "files",
                      starting: str = "earliest", max_files_per_trigger: int | None = None,
                      with_metadata: bool = False, **options: str) -> DataFrame:
    """Subscribe to the feed: a Kafka topic (``kind="kafka"``) or a folder of text files.

    For Kafka, ``source`` is the topic and ``options`` carry at least
    ``kafka.bootstrap.servers``; ``starting`` is 'earliest', 'latest' or
    JSON offsets such as ``{"orders": {"0": 1200}}``; a topic
    with few partitions can be read by more tasks with ``minPartitions``.  For a
    folder, each line of each new file is one message and files are taken in
    modification order, so only 'earliest' applies.  The result has the message
    text as ``value``; with ``with_metadata`` Kafka streams also keep
    ``kafka_partition``, ``kafka_offset`` and ``kafka_ts``.
    """
    if starting not in ("earliest", "latest") and not (kind == "kafka" and starting.startswith("{")):
        raise ValueError(f"starting must be 'earliest', 'latest' or a topic's offsets as JSON, not {starting!r}")
    if kind == "kafka":
        raw = (spark.readStream.format("kafka")
               .option("subscribe", source)
               .option("startingOffsets", starting)
               .options(**options)
               .load())
        cols = [F.col("value").cast("string").alias("value")]
        if with_metadata:
            cols += [F.col("partition").alias("kafka_partition"),
                     F.col("offset").alias("kafka_offset"),
                     F.col("timestamp").alias("kafka_ts")]
        return raw.select(*cols)
    if kind != "files":
        raise ValueError(f"kind must be 'files' or 'kafka', not {kind!r}")
    if starting != "earliest":
        raise ValueError("a folder source always starts with the files already present")
    reader = spark.readStream.format("text").options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source).select("value")
