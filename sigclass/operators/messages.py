"""Message payloads: strict decoding of JSON beats and encoding of rows as
JSON messages.

A payload is a UTF-8 JSON object whose keys t1..t187 (and optionally
``label``) hold the amplitudes, as strings or bare numbers. Decoding parses
each payload once into a struct of strings, checks it, and gives either a
signal and label or a reject reason, so one bad message never stops a stream:

- ``malformed``: no payload, or not one complete JSON object;
- ``missing_feature``: some t1..t187 absent or JSON null (keys are
  case-sensitive);
- ``not_a_number``: an amplitude that is neither a number nor a spelling of
  NaN or infinity;
- ``not_finite``: an amplitude that spells NaN or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigclass.config import LABEL, WIDTH, amplitude_names
from sigclass.functions import numbers
from sigclass.functions.fences import computed_once

VALID = "valid"
REJECTED = "rejected"
#: Stands behind every payload when it is parsed; no payload may hold it.
END_MARK = "end-of-beat-payload"


def payload_schema(width: int = WIDTH) -> T.StructType:
    """Every field as text, so quoted and bare numbers both survive parsing."""
    fields = [T.StructField(n, T.StringType(), True) for n in amplitude_names(width)]
    return T.StructType(fields + [T.StructField(LABEL, T.StringType(), True)])


def payload_text(value: Column) -> Column:
    """The payload bytes as UTF-8 text (NULL stays NULL)."""
    return value.cast("string")


def _parsed_payload(text: Column, width: int) -> Column:
    """The payload parsed once, as the first element of a JSON array with an end mark
    behind it. The parser stops at the first bracket that closes the array, so the mark
    is only found if the payload is one value and nothing follows it."""
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{LABEL}":"{END_MARK}"}}]'))
    return F.from_json(marked, T.ArrayType(payload_schema(width)), strict)


def _whole_object(text: Column, parsed: Column) -> Column:
    """True when the text is one complete JSON object, with nothing but white
    space around it."""
    ended = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1)).getField(LABEL) == END_MARK) & ~F.contains(text, F.lit(END_MARK))
    return F.coalesce(ended & F.get(parsed, F.lit(0)).isNotNull(), F.lit(False))


def parse(messages: DataFrame, keep: list[str], width: int = WIDTH) -> DataFrame:
    """First steps of decoding: ``keep`` columns, whether the payload is one
    whole JSON object (``_whole``), its amplitude texts trimmed, in order
    (``_t``), their doubles (``_d``) and the label text (``_label``).

    Each step is its own projection. Catalyst keeps a costly expression that
    later steps read several times in its own projection, so each payload is
    parsed once and each field read once.
    """
    text = F.col("value").cast("string")
    parsed = messages.select(*keep, text.alias("_text"), _parsed_payload(text, width).alias("_a"))
    parsed = parsed.select(*keep, F.get("_a", F.lit(0)).alias("_p"), _whole_object(F.col("_text"), F.col("_a")).alias("_whole"))
    p = F.col("_p")
    texts = parsed.select(
        *keep,
        "_whole",
        numbers.trimmed_array([p.getField(n) for n in amplitude_names(width)]).alias("_t"),
        p.getField(LABEL).alias("_label"),
    )
    return texts.select("*", numbers.doubles(F.col("_t")).alias("_d"))


def checks(parsed: DataFrame, keep: list[str], width: int = WIDTH) -> DataFrame:
    """The output of :func:`parse` judged: ``keep`` columns, then ``signal``,
    ``label``, ``status`` and ``reason``.

    The reason is computed in a projection of its own and the other columns
    read it, so each row is judged once.
    """
    reason = F.when(~F.col("_whole"), F.lit("malformed")).otherwise(
        numbers.row_reason(F.col("_t"), F.col("_d"), width, "missing_feature", "not_a_number", "not_finite")
    )
    judged = parsed.select(*keep, "_d", "_label", computed_once(reason).alias("reason"))
    ok = F.col("reason").isNull()
    return judged.select(
        *keep,
        computed_once(F.when(ok, F.col("_d"))).alias("signal"),
        computed_once(F.when(ok, numbers.binary_label(F.col("_label")))).alias("label"),
        F.when(ok, F.lit(VALID)).otherwise(F.lit(REJECTED)).alias("status"),
        "reason",
    )


def decode(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset"), width: int = WIDTH) -> DataFrame:
    """Decode the ``value`` column of a message table or stream: ``keep``
    columns, then signal, label, status ('valid' or 'rejected') and reason."""
    present = [c for c in keep if c in messages.columns]
    return checks(parse(messages, present, width), present, width)


def device(key: Column) -> Column:
    """The message key as UTF-8 text: the sending device (NULL when absent)."""
    return key.cast("string")


def rejects(messages: DataFrame, width: int = WIDTH) -> DataFrame:
    """Messages that fail decoding, with the raw payload kept for repair:
    topic, partition, offset, timestamp, device, payload, reason."""
    keep = ["topic", "partition", "offset", "timestamp", "key", "value"]
    judged = checks(parse(messages, keep, width), keep, width)
    return judged.where(F.col("reason").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        device(F.col("key")).alias("device"),
        payload_text(F.col("value")).alias("payload"),
        "reason",
    )


def amplitude_text(x: Column) -> Column:
    """A double written so that reading the text back gives the same double;
    NaN and infinities as 'NaN', 'Infinity' and '-Infinity'."""
    return x.cast("string")


def encode_beat(signal: Column, label: Column, width: int = WIDTH) -> Column:
    """JSON object text with keys t1..t<width> and ``label``, every value a
    string; NULL fields are left out."""
    parts = [amplitude_text(signal.getItem(i)).alias(n) for i, n in enumerate(amplitude_names(width))]
    parts.append(label.cast("string").alias(LABEL))
    return F.to_json(F.struct(*parts))


def topic_for_label(label: Column, normal: str, abnormal: str, other: str) -> Column:
    """The class topic of a labelled row: ``abnormal`` for 1, ``normal`` for 0,
    ``other`` for anything else."""
    return (
        F.when(label == 1, F.lit(abnormal)).when(label == 0, F.lit(normal)).otherwise(F.lit(other))
    )
