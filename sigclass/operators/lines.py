"""CSV lines keyed by each file's own header.

Replay files and class files are plain CSV text whose first line names the
fields. Lines are handled as rows of a table (file_name, line_no, line), so
the same code serves files on disk and lines stored in a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigclass.config import WIDTH
from sigclass.functions import numbers
from sigclass.functions.fences import computed_once

BOM = "﻿"


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def header_names(line: Column) -> Column:
    """Field names of a header line, without a leading byte-order mark or a
    trailing carriage return."""
    return F.split(F.regexp_replace(strip_cr(line), f"^{BOM}", ""), ",", -1)


def next_repeat(names: Column) -> Column:
    """For each 0-based position, the position where its name next appears,
    or NULL when it does not appear again."""
    n = F.size(names)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.when(
            F.array_position(F.slice(names, i + 2, n), names.getItem(i)) > 0,
            i + F.array_position(F.slice(names, i + 2, n), names.getItem(i)),
        ),
    )


def headers(lines: DataFrame, key: str = "file_name") -> DataFrame:
    """One row per file from its line 1: key, names and, per position, where
    the same name appears next (computed once per file)."""
    first = lines.where(F.col("line_no") == 1).select(key, header_names(F.col("line")).alias("names"))
    return first.select(key, "names", next_repeat(F.col("names")).alias("next_at"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header, without a trailing carriage return; blank
    lines are dropped."""
    clean = strip_cr(F.col("line"))
    return lines.where(F.col("line_no") > 1).withColumn("line", clean).where(F.col("line") != "")


def named_fields(lines: DataFrame, key: str = "file_name") -> DataFrame:
    """Each data line paired with its file's header: key, line_no, names and
    values (arrays of equal length, text exactly as written).

    Names and fields pair up by position as far as both go, so names beyond
    a short line are absent and fields beyond the header are dropped; when a
    name repeats among the pairs, its last field wins.
    """
    heads = headers(lines, key)
    body = data_lines(lines).select(key, "line_no", F.split(F.col("line"), ",", -1).alias("fields"))
    joined = body.join(heads, on=key, how="inner")
    paired = F.least(F.size("names"), F.size("fields"))
    kept = joined.select(
        key,
        "line_no",
        "names",
        "fields",
        F.filter(
            F.sequence(F.lit(0), paired - 1),
            lambda i: F.coalesce(F.col("next_at").getItem(i) >= paired, F.lit(True)),
        ).alias("_use"),
    )
    return kept.select(
        key,
        "line_no",
        F.transform("_use", lambda i: F.col("names").getItem(i)).alias("names"),
        F.transform("_use", lambda i: F.col("fields").getItem(i)).alias("values"),
    )


def as_json(names: Column, values: Column) -> Column:
    """A JSON object of text fields from parallel name and value arrays."""
    return F.to_json(F.map_from_arrays(names, values))


def typed_fields(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Data lines validated as beats: ``width`` amplitudes and a 0/1 label.

    Fields split on commas and may carry padding spaces. The first failing
    rule gives the reason: 'field_count' (not exactly width + 1 fields),
    'not_a_number', 'not_finite' (a spelling of NaN or infinity) or
    'bad_label' (not a number equal to 0 or 1).
    """
    split = data_lines(lines).select("*", F.split(F.col("line"), ",", -1).alias("_f"))
    f = F.col("_f")
    texts = split.select(
        "*",
        F.transform(F.slice(f, 1, width), numbers.trimmed).alias("_t"),
        numbers.binary_label(F.try_element_at(f, F.lit(width + 1))).alias("_label"),
    )
    coded = texts.select("*", numbers.doubles(F.col("_t")).alias("_d"))
    reason = (
        F.when(F.size(f) != width + 1, F.lit("field_count"))
        .otherwise(numbers.row_reason(F.col("_t"), F.col("_d"), width, "not_a_number", "not_a_number", "not_finite"))
    )
    reason = F.coalesce(reason, F.when(F.col("_label").isNull(), F.lit("bad_label")))
    keep = [c for c in lines.columns if c != "line"]
    judged = coded.select(*keep, "_d", "_label", computed_once(reason).alias("reason"))
    ok = F.col("reason").isNull()
    return judged.select(
        *keep,
        computed_once(F.when(ok, F.col("_d"))).alias("signal"),
        computed_once(F.when(ok, F.col("_label"))).alias("label"),
        F.when(ok, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
    )
