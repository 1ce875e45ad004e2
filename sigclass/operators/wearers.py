"""Who wore a monitoring device at a given time.

Periods in which people wear a device can overlap, stay open or be entered twice.
They are first cut into periods without overlap, each with one wearer. A message then
only looks at the periods of its device and day, so a busy device with a long
history costs no more than others, and streams join like tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def worn_periods(assignments: DataFrame) -> DataFrame:
    """device_id, worn_from, worn_to (NULL: still worn), subject_id: periods of a device
    that do not overlap and that are worn throughout.

    Of several assignments at a time the one that started last counts, then the one
    with the greatest assignment_id. A period runs from its start up to, not
    including, its end; assignments without a start or that end before they start never
    count. The assignments of one device are compared in one row.
    """
    real = assignments.where("device_id IS NOT NULL AND (valid_to IS NULL OR valid_from < valid_to) AND valid_from IS NOT NULL")
    known = F.struct("valid_from", "assignment_id", "valid_to", "subject_id")
    per_device = real.groupBy("device_id").agg(F.collect_list(known).alias("all"))
    ends = F.concat(F.transform("all", lambda a: a.valid_from), F.transform("all", lambda a: a.valid_to))
    per_device = per_device.withColumn("times", F.array_sort(F.array_distinct(F.array_compact(ends))))

    def period(start, i):
        worn = lambda a: (a.valid_from <= start) & (a.valid_to.isNull() | (a.valid_to > start))
        return F.struct(
            start.alias("worn_from"), F.get("times", i + 1).alias("worn_to"), F.array_max(F.filter("all", worn)).alias("by")
        )

    periods = per_device.select("device_id", F.explode(F.transform("times", period)).alias("p")).where("p.by IS NOT NULL")
    return periods.select("device_id", "p.worn_from", "p.worn_to", "p.by.subject_id")


def with_subject(messages: DataFrame, periods: DataFrame, time: str, device: str = "device") -> DataFrame:
    """``messages`` with subject_id: who wore the device at the message's own time,
    NULL if nobody is known to. Every message stays, once. ``periods`` comes from
    ``worn_periods``; ``messages`` may be a stream."""
    day = lambda at: F.floor(F.unix_seconds(at) / 86400)
    ended = periods.where("worn_to IS NOT NULL")
    by_day = ended.select(
        F.col("device_id").alias("_device"), F.explode(F.sequence(day("worn_from"), day("worn_to"))).alias("_day"),
        F.col("worn_from").alias("_from"), F.col("worn_to").alias("_to"), F.struct("subject_id").alias("_then"),
    )
    current = periods.where("worn_to IS NULL").select(
        F.col("device_id").alias("_open_device"), F.col("worn_from").alias("_open"), F.struct("subject_id").alias("_now")
    )
    at = F.col(time)
    found = messages.join(
        by_day, (F.col(device) == F.col("_device")) & (day(time) == F.col("_day")) & (at >= F.col("_from")) & (at < F.col("_to")), "left"
    ).join(current, (F.col(device) == F.col("_open_device")) & (at >= F.col("_open")), "left")
    return found.select(*messages.columns, F.coalesce("_then", "_now").getField("subject_id").alias("subject_id"))
