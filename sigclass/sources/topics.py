"""The message log: reading topics as a table or an unbounded stream, and
publishing rows as messages.

Messages have the columns of Spark's Kafka source: key, value, topic,
partition, offset, timestamp, timestampType. With ``servers`` the functions use
the Kafka connector (``spark-sql-kafka-0-10`` must be on the classpath);
without it, a folder of Parquet files with the same columns stands in for the
broker, read with the file stream source.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)


def _offset_filter(df: DataFrame, starting_offsets: dict[str, dict[int, int]] | None) -> DataFrame:
    """Keep messages at or after the given offset of their topic partition."""
    if not starting_offsets:
        return df
    cond = None
    for topic, parts in starting_offsets.items():
        for part, first in parts.items():
            c = (F.col("topic") == topic) & (F.col("partition") == part) & (F.col("offset") >= first)
            cond = c if cond is None else cond | c
    listed = None
    for topic, parts in starting_offsets.items():
        c = (F.col("topic") == topic) & F.col("partition").isin(list(parts))
        listed = c if listed is None else listed | c
    return df.where(cond | ~listed)


def _next_offset(spark: SparkSession, path: str) -> int:
    """One more than the highest offset in the log at ``path``; 0 for a new log."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return 0
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path).agg(F.coalesce(F.max("offset") + 1, F.lit(0))).first()[0]


def _stream_path(spark: SparkSession, path: str) -> str:
    """The file stream source watches folders. A log held in one Parquet file
    is watched through a glob that matches just that file."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(folder).isFile():
        trimmed = path.rstrip("/")
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return path


def read_topics(
    spark: SparkSession,
    path: str | None = None,
    topics: list[str] | None = None,
    servers: str | None = None,
    starting_offsets: dict[str, dict[int, int]] | None = None,
    stream: bool = True,
    **options: str,
) -> DataFrame:
    """The message log over ``topics`` (all when None), from the earliest
    offsets or from ``starting_offsets`` ({topic: {partition: offset}}).

    With ``stream`` the result is an unbounded streaming DataFrame; otherwise a
    batch table of what is there now. Extra ``options`` go to the source, such
    as ``maxOffsetsPerTrigger`` (Kafka) or ``maxFilesPerTrigger`` (files).
    """
    if servers:
        reader = spark.readStream if stream else spark.read
        reader = reader.format("kafka").option("kafka.bootstrap.servers", servers)
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        else:
            reader = reader.option("subscribePattern", ".*")
        if starting_offsets:
            spec = {t: {str(p): o for p, o in parts.items()} for t, parts in starting_offsets.items()}
            reader = reader.option("startingOffsets", json.dumps(spec))
        else:
            reader = reader.option("startingOffsets", "earliest")
        return reader.options(**options).load()
    if path is None:
        raise ValueError("either a folder path or Kafka servers are needed")
    if stream:
        df = spark.readStream.schema(MESSAGE_SCHEMA).options(**options).parquet(_stream_path(spark, path))
    else:
        df = spark.read.schema(MESSAGE_SCHEMA).options(**options).parquet(path)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return _offset_filter(df, starting_offsets)


def publish(
    messages: DataFrame,
    path: str | None = None,
    servers: str | None = None,
    partitions: int = 4,
    first_offset: int = 0,
    **options: str,
) -> None:
    """Publish rows with ``topic``, ``value`` and an optional ``key`` (string
    or binary) as messages. A failed write fails the job.

    To Kafka, the broker assigns partitions and offsets. To a folder, the rows
    are appended as Parquet with the message-log columns: the partition is a
    hash of the key (of the value when the key is NULL), and offsets are
    unique and rise in the order of the rows within each write task, starting
    at ``first_offset`` or after the highest offset already in the folder;
    messages of one key keep their order. One application at a time may
    publish to a folder.
    """
    key = F.col("key").cast("binary") if "key" in messages.columns else F.lit(None).cast("binary")
    value = F.col("value").cast("binary")
    if servers:
        out = messages.select(key.alias("key"), value.alias("value"), F.col("topic"))
        out.write.format("kafka").option("kafka.bootstrap.servers", servers).options(**options).save()
        return
    if path is None:
        raise ValueError("either a folder path or Kafka servers are needed")
    first = max(first_offset, _next_offset(messages.sparkSession, path))
    part = F.pmod(F.xxhash64(F.coalesce(key, value)), F.lit(partitions)).cast("int")
    out = messages.select(key.alias("key"), value.alias("value"), F.col("topic"), part.alias("partition"))
    out = out.select(
        "key",
        "value",
        "topic",
        "partition",
        (F.monotonically_increasing_id() + F.lit(first)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("append").parquet(path)
