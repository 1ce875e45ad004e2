"""Strict reading of numbers written as text, as CSV fields and message
payloads carry them.

A field is a *number* when, trimmed of white space, it is a decimal or
scientific literal such as ``1``, ``-0.5``, ``.5`` or ``1.0e-05``. It is a
*non-finite spelling* when it is NaN or infinity in any case, with an optional
sign: ``NaN``, ``inf``, ``-Infinity``. Anything else (empty text, ``abc``,
Java-only forms such as ``1d`` or ``0x1p3``) is not a number.

A row of many fields is judged as a whole: its trimmed texts are cast to
doubles in one array cast, and the row joined into one string is checked
against the characters of decimal literals. Rows that pass need only a
finiteness check; the per-field codes, made by one small lambda
(``transform``), are computed only for the rare rows that do not. The plan
stays the same size however wide the row is, which keeps every micro-batch
of a stream quick to plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a decimal or scientific literal may contain.
NUMBER_CHARS = "0123456789.eE+-"
# Spellings of NaN and infinity, compared lower-cased.
NON_FINITE_SPELLINGS = ["nan", "+nan", "-nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"]

# Codes of a field: finite number, NaN or infinity, not a number.
FINITE = 0
NON_FINITE = 1
NOT_A_NUMBER = 2

_WHITE = " \t\r\n"
_INF = float("inf")


def trimmed(text: Column) -> Column:
    """Text without surrounding spaces, tabs, carriage returns or newlines."""
    return F.trim(text, F.lit(_WHITE))


def _is_number_trimmed(t: Column) -> Column:
    return t.try_cast("double").isNotNull() & (F.translate(t, NUMBER_CHARS, "") == "")


def is_number(text: Column) -> Column:
    """True when ``text`` is a decimal or scientific literal (any size)."""
    return F.coalesce(_is_number_trimmed(trimmed(text)), F.lit(False))


def to_double(text: Column) -> Column:
    """The double that a number or NaN/infinity spelling stands for."""
    return trimmed(text).try_cast("double")


def field_code(t: Column) -> Column:
    """Code of one trimmed field: 0 finite number, 1 NaN or infinity (spelled,
    or a literal too large for a double), 2 not a number, NULL when missing."""
    value = t.try_cast("double")
    number = _is_number_trimmed(t)
    return (
        F.when(t.isNull(), F.lit(None).cast("int"))
        .when(number & (F.abs(value) < F.lit(_INF)), F.lit(FINITE))
        .when(number | F.lower(t).isin(NON_FINITE_SPELLINGS), F.lit(NON_FINITE))
        .otherwise(F.lit(NOT_A_NUMBER))
    )


def trimmed_array(fields: list[Column]) -> Column:
    """The fields, trimmed, as one array of text."""
    return F.array(*[trimmed(f) for f in fields])


def field_codes(texts: Column) -> Column:
    """Per-element codes of an array of trimmed texts."""
    return F.transform(texts, field_code)


def doubles(texts: Column) -> Column:
    """An array of trimmed texts read as doubles, element by element, in one
    generated loop; an element that is not a number becomes NULL."""
    return texts.try_cast("array<double>")


# A joined row of trimmed fields whose characters can only form numbers.
_PLAIN_ROW = r"^[0-9eE.+\-\x00]*$"


def row_reason(texts: Column, values: Column, width: int, missing: str, not_a_number: str, not_finite: str) -> Column:
    """The first failing rule of a row, NULL when every field is a finite
    number: some field missing, some field not a number, some NaN/infinity.

    ``texts`` are the trimmed fields and ``values`` their doubles. Most rows
    take the fast path: every value parsed and the joined row holds only the
    characters of decimal literals, so every field is a number and only
    finiteness is left to check. The per-field codes are computed only for
    the other rows.
    """
    plain = F.array_join(texts, "\u0000").rlike(_PLAIN_ROW) & (F.size(F.array_compact(values)) == F.lit(width))
    finite = F.coalesce((F.array_max(values) < F.lit(_INF)) & (F.array_min(values) > F.lit(-_INF)), F.lit(False))
    return (
        F.when(F.size(F.array_compact(texts)) < F.lit(width), F.lit(missing))
        .when(plain, F.when(~finite, F.lit(not_finite)))
        .when(F.array_contains(field_codes(texts), NOT_A_NUMBER), F.lit(not_a_number))
        .otherwise(F.lit(not_finite))
    )


def binary_label(text: Column) -> Column:
    """0 or 1 when ``text`` is a number equal to 0 or 1 ('1', '1.0',
    '1.000000000000000000e+00'); NULL for anything else."""
    value = F.when(is_number(text), to_double(text))
    return F.when(value.isin(0.0, 1.0), value.cast("bigint"))
