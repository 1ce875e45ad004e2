"""Jobs over the message log and the replay files: decoding and quarantine of
payloads, offset summaries, late-message detection, and publishing beats and
replay lines as messages (the work of the producer, done by Spark tasks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigclass import session
from sigclass.config import TOPIC_ABNORMAL, TOPIC_LIVE, TOPIC_NORMAL
from sigclass.operators import lines as csvlines
from sigclass.operators import messages as codec
from sigclass.operators.running import running
from sigclass.plans import common, sqlparts
from sigclass.sources import tables, topics

LATE_AFTER_SECONDS = 60.0


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded: topic, partition, offset, signal, label, status, reason."""
    return codec.decode(tables.ecg_messages(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that fail decoding, with raw payload and reason, also written
    to a quarantine table."""
    bad = codec.rejects(tables.ecg_messages(spark, data_dir))
    path = session.run_folder(spark, "message_rejects") + "/quarantine"
    bad.write.parquet(path)
    return spark.read.parquet(path)


def topic_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: n, offset range, gaps, time range, NULL keys and payloads."""
    log = tables.ecg_messages(spark, data_dir)
    per = log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_time"),
        F.max("timestamp").alias("max_time"),
        F.count_if(F.col("key").isNull()).alias("n_null_key"),
        F.count_if(F.col("value").isNull()).alias("n_null_value"),
    )
    gaps = F.col("max_offset") - F.col("min_offset") + 1 - F.col("n")
    return per.select(
        "topic", "partition", "n", "min_offset", "max_offset", gaps.alias("gaps"),
        "min_time", "max_time", "n_null_key", "n_null_value",
    )


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose timestamp is more than a minute older than the newest
    timestamp at a smaller offset of the same topic partition: topic,
    partition, offset, timestamp, lag_seconds.

    The running maximum is computed over offset ranges (see
    :mod:`sigclass.operators.running`), so a busy partition is spread over
    many tasks instead of one.
    """
    log = tables.ecg_messages(spark, data_dir).select(
        "topic", "partition", "offset", "timestamp", F.unix_micros("timestamp").alias("_ts")
    )
    ranked = running(log, ["topic", "partition"], "offset", ["_ts"], how="max")
    lag = (F.col("_ts_before") - F.col("_ts")) / F.lit(1e6)
    return ranked.where(lag > LATE_AFTER_SECONDS).select(
        "topic", "partition", "offset", "timestamp", lag.cast("double").alias("lag_seconds")
    )


def samples_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every beat, repeats and invalid ones included, published as a JSON
    message of text fields to the topic of its label, keyed by sample_id:
    sample_id, topic, key, value."""
    beats = common.labelled_beats(spark, data_dir)
    msgs = beats.select(
        "sample_id",
        codec.topic_for_label(F.col("label"), TOPIC_NORMAL, TOPIC_ABNORMAL, TOPIC_LIVE).alias("topic"),
        F.col("sample_id").cast("string").alias("key"),
        codec.encode_beat(F.col("signal"), F.col("label")).alias("value"),
    )
    path = session.run_folder(spark, "samples_publish") + "/topics"
    topics.publish(msgs.select("key", "value", "topic"), path=path)
    published = topics.read_topics(spark, path, stream=False)
    return published.select(
        F.col("key").cast("string").cast("bigint").alias("sample_id"),
        "topic",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def replay_messages(lines: DataFrame) -> DataFrame:
    """One message per data line of replay files: topic (by the file's class),
    file_name, line_no, key ('<file_name>:<line_no>', to trace each message
    back to its line) and value (JSON object of header-named text fields)."""
    named = csvlines.named_fields(lines)
    topic = F.when(F.col("file_name").startswith("replay_abnormal"), F.lit(TOPIC_ABNORMAL)).when(
        F.col("file_name").startswith("replay_normal"), F.lit(TOPIC_NORMAL)
    )
    return named.select(
        topic.alias("topic"),
        "file_name",
        "line_no",
        F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string")).alias("key"),
        csvlines.as_json(F.col("names"), F.col("values")).alias("value"),
    )


def publish_replay(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Publish the replay files' lines to the topic folder ``path``; returns
    the published messages as read back from it."""
    msgs = replay_messages(tables.replay_lines(spark, data_dir)).where(F.col("topic").isNotNull())
    ordered = msgs.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    topics.publish(ordered.select("key", "value", "topic"), path=path)
    return topics.read_topics(spark, path, stream=False)


def replay_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of the replay files published as a message:
    topic, file_name, line_no, value."""
    path = session.run_folder(spark, "replay_publish") + "/topics"
    published = publish_replay(spark, data_dir, path)
    key = F.col("key").cast("string")
    return published.select(
        "topic",
        F.regexp_extract(key, r"^(.*):([0-9]+)$", 1).alias("file_name"),
        F.regexp_extract(key, r"^(.*):([0-9]+)$", 2).cast("bigint").alias("line_no"),
        F.col("value").cast("string").alias("value"),
    )


def ingest_replay_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay lines typed and validated: file_name, line_no, signal, label,
    status, reason. Valid rows are written to a beat table, rejected ones to a
    quarantine table."""
    typed = csvlines.typed_fields(tables.replay_lines(spark, data_dir))
    root = session.run_folder(spark, "ingest_replay_csv")
    typed.write.partitionBy("status").parquet(root + "/lines")
    stored = spark.read.parquet(root + "/lines")
    return stored.select("file_name", "line_no", "signal", "label", "status", "reason")


# DuckDB statements of what the jobs above return, for their tests.
TOPIC_OFFSET_RANGES_SQL = (
    'SELECT topic, "partition", count(*) AS n, min("offset") AS min_offset, max("offset") AS max_offset, '
    'max("offset") - min("offset") + 1 - count(*) AS gaps, min(timestamp) AS min_time, max(timestamp) AS max_time, '
    'count(*) FILTER (key IS NULL) AS n_null_key, count(*) FILTER (value IS NULL) AS n_null_value '
    'FROM ecg_messages GROUP BY topic, "partition"'
)
LATE_MESSAGE_REPORT_SQL = (
    'SELECT topic, "partition", "offset", timestamp, (epoch_us(m) - epoch_us(timestamp)) / 1e6 AS lag_seconds FROM ('
    'SELECT *, max(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset" '
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM ecg_messages) "
    f"WHERE epoch_us(m) - epoch_us(timestamp) > {LATE_AFTER_SECONDS} * 1e6"
)
DECODE_MESSAGES_SQL = (
    f'SELECT topic, "partition", "offset", signal, label, status, reason FROM ({sqlparts.DECODED_MESSAGES})'
)
MESSAGE_REJECTS_SQL = (
    f'SELECT topic, "partition", "offset", timestamp, device, payload, reason FROM ({sqlparts.DECODED_MESSAGES}) '
    "WHERE reason IS NOT NULL"
)
INGEST_REPLAY_CSV_SQL = sqlparts.TYPED_REPLAY_LINES
REPLAY_PUBLISH_SQL = sqlparts.REPLAY_MESSAGES
