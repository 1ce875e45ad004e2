"""Running aggregates over scored or decoded message streams.

Each function returns an aggregation that works on a stream (run it with
:func:`sigclass.streaming.sinks.start_changelog`) and on a table alike. All
of them combine partial results inside each task before the shuffle, so a
device or topic that sends a third of the traffic still adds only one row
per task to the exchange.

No watermark is set: these reports count every message, however late, so
their state keeps every group. ``allowed_lateness`` bounds that state for
long-running feeds by dropping messages later than the given interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigclass.streaming.scoring import SCORED, is_alert


def _count(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def topic_status_counts(decoded: DataFrame) -> DataFrame:
    """Messages per (topic, status, reason)."""
    return decoded.groupBy("topic", "status", "reason").agg(F.count(F.lit(1)).alias("n"))


def running_confusion(scored: DataFrame) -> DataFrame:
    """Per topic, over scored messages with a label: n, tp, fp, tn, fn, accuracy."""
    rows = scored.where((F.col("status") == SCORED) & F.col("label").isNotNull())
    y, p = F.col("label"), F.col("prediction")
    tp = _count((y == 1) & (p == 1))
    fp = _count((y == 0) & (p == 1))
    tn = _count((y == 0) & (p == 0))
    fn = _count((y == 1) & (p == 0))
    n = F.count(F.lit(1))
    return rows.groupBy("topic").agg(
        n.alias("n"),
        tp.alias("tp"),
        fp.alias("fp"),
        tn.alias("tn"),
        fn.alias("fn"),
        F.try_divide((tp + tn).cast("double"), n).alias("accuracy"),
    )


def alert_counts_windowed(scored: DataFrame, window: str = "10 minutes", allowed_lateness: str | None = None) -> DataFrame:
    """Per device and tumbling event-time window (aligned to the epoch):
    n_scored, n_alerts and max_score over scored messages."""
    rows = scored.where(F.col("status") == SCORED)
    if allowed_lateness:
        rows = rows.withWatermark("timestamp", allowed_lateness)
    return rows.groupBy("device", F.window("timestamp", window).alias("window")).agg(
        F.count(F.lit(1)).alias("n_scored"),
        _count(is_alert(F.col("score"))).alias("n_alerts"),
        F.max("score").alias("max_score"),
    )


def flatten_windows(counts: DataFrame) -> DataFrame:
    """device, window_start, window_end, n_scored, n_alerts, max_score."""
    return counts.select(
        "device",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "n_scored",
        "n_alerts",
        "max_score",
    )


def replay_groups(messages: DataFrame) -> DataFrame:
    """Producer retries grouped: per (topic, key, payload digest), the first
    copy (smallest timestamp, then partition, then offset) and the number of
    copies.

    Payloads are compared through their SHA-256 digest, so the state holds
    32 bytes per group instead of the payload. A message without a payload is
    never a copy: it forms a group of its own. On a stream the state keeps
    one small row per distinct message, since a retry may come at any time;
    the first copy and the count stay exact however late it arrives.
    """
    digest = F.when(F.col("value").isNotNull(), F.sha2(F.col("value"), 256)).otherwise(
        F.concat_ws(":", F.lit("none"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    )
    order = F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))
    first = F.struct(F.col("partition"), F.col("offset"))
    return messages.groupBy("topic", "key", digest.alias("digest")).agg(
        F.min_by(first, order).alias("first"), F.count(F.lit(1)).alias("copies")
    )


def kept_messages(groups: DataFrame) -> DataFrame:
    """topic, partition, offset, device, copies of the first copy of each group."""
    return groups.select(
        "topic",
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        F.col("key").cast("string").alias("device"),
        "copies",
    )


def latest_per_device(scored: DataFrame) -> DataFrame:
    """Per device (non-null key), its latest scored message (greatest
    timestamp, then offset, then partition, then topic) and n_scored."""
    rows = scored.where((F.col("status") == SCORED) & F.col("device").isNotNull())
    order = F.struct("timestamp", "offset", "partition", "topic")
    latest = F.struct(
        F.col("timestamp").alias("last_time"), "topic", "partition", "offset", "score", "prediction"
    )
    return rows.groupBy("device").agg(F.max_by(latest, order).alias("latest"), F.count(F.lit(1)).alias("n_scored"))


def flatten_latest(table: DataFrame) -> DataFrame:
    """device, last_time, topic, partition, offset, score, prediction, n_scored."""
    return table.select(
        "device",
        *[F.col(f"latest.{c}").alias(c) for c in ("last_time", "topic", "partition", "offset", "score", "prediction")],
        "n_scored",
    )


def alert_spells(alerts: DataFrame, minutes: int = 60) -> DataFrame:
    """Alerts per person, device and span of ``minutes`` (aligned to the epoch): first and
    last event_time, n_alerts and max_score. ``alerts`` has subject_id, device, event_time, score.

    Alerts in one span are less than ``minutes`` apart, so ``episodes`` needs no more than this."""
    span = F.floor(F.unix_seconds("event_time") / (60 * minutes))
    return alerts.groupBy("subject_id", "device", span.alias("span")).agg(
        F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("n_alerts"), F.max("score").alias("max_score"),
    )


def episodes(spells: DataFrame, minutes: int = 60) -> DataFrame:
    """subject_id, started_at, ended_at, n_alerts, n_devices, max_score: each person's alerts
    grouped so that neighbours are at most ``minutes`` apart. ``spells`` come from ``alert_spells``
    with the same ``minutes``."""
    order = Window.partitionBy("subject_id").orderBy("started_at", "device")
    quiet_since = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.unix_micros("started_at") - F.unix_micros(quiet_since) > minutes * 60_000_000
    numbered = spells.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int")).withColumn("episode", F.sum("begins").over(order))
    span = (F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_alerts").alias("n_alerts"))
    per_device = numbered.groupBy("subject_id", "episode", "device").agg(*span, F.max("max_score").alias("max_score"))
    return per_device.groupBy("subject_id", "episode").agg(*span, F.count("*").alias("n_devices"), F.max("max_score").alias("max_score")).drop("episode")
