"""Column expressions over signals held as ``array<double>``.

Everything here is a built-in Spark expression, so it runs inside the JVM and
is planned by Catalyst; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sigclass.config import WIDTH, amplitude_names

_INF = float("inf")


def pack(prefix_columns: list[str] | None = None) -> Column:
    """Pack the amplitude columns t1..t187 into one ordered array, keeping
    NULL, NaN and infinities in place."""
    names = prefix_columns or amplitude_names()
    return F.array(*[F.col(n) for n in names])


def unpack(signal: str | Column, width: int = WIDTH) -> list[Column]:
    """Columns t1..t<width> taken from an array, for the wide training format."""
    sig = F.col(signal) if isinstance(signal, str) else signal
    return [sig.getItem(i).alias(n) for i, n in enumerate(amplitude_names(width))]


def n_missing(signal: Column) -> Column:
    """Number of NULL elements (NULL for a NULL array)."""
    return F.size(signal) - F.size(F.array_compact(signal))


def n_nan(signal: Column) -> Column:
    """Number of NaN elements (NULL for a NULL array)."""
    return F.size(F.filter(signal, lambda x: F.isnan(x)))


def has_missing(signal: Column) -> Column:
    """True when some element is NULL."""
    return F.size(F.array_compact(signal)) < F.size(signal)


def all_finite(signal: Column) -> Column:
    """True when no non-NULL element is NaN or infinite.

    Spark orders NaN above every number, so the array maximum is NaN or
    +Infinity exactly when such an element exists; the minimum catches
    -Infinity. An array of only NULLs counts as finite here; pair it with
    :func:`has_missing`.
    """
    top = F.array_max(signal)
    bottom = F.array_min(signal)
    return F.coalesce((top < F.lit(_INF)) & (bottom > F.lit(-_INF)), F.lit(True))


def fill_missing(signal: Column, value: float = 0.0) -> Column:
    """Replace NULL and NaN elements by ``value``; length and order are kept."""
    return F.transform(signal, lambda x: F.coalesce(F.nanvl(x, F.lit(value)), F.lit(value)))


def downsample(signal: Column, factor: Column | int) -> Column:
    """Keep the elements at 0-based positions 0, k, 2k, ... (no filtering)."""
    k = factor if isinstance(factor, Column) else F.lit(factor)
    return F.filter(signal, lambda x, i: i % k == 0)


def crop_pad(signal: Column, width: int = WIDTH, value: float = 0.0) -> Column:
    """Keep the first ``width`` elements, then append ``value`` up to ``width``."""
    head = F.slice(signal, 1, width)
    missing = F.greatest(F.lit(width) - F.size(head), F.lit(0))
    return F.concat(head, F.array_repeat(F.lit(value).cast("double"), missing))


def window_mean(signal: Column, first: int, last: int) -> Column:
    """Mean of the 1-based positions ``first``..``last`` of an array."""
    terms = [signal.getItem(i - 1) for i in range(first, last + 1)]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total / F.lit(float(len(terms)))


def st_shift_score(signal: Column) -> Column:
    """A model-free MI score: the mean amplitude of positions 10..29 minus the
    mean of positions 35..49. The ST-segment shift of an infarction raises the
    first window against the second, so larger values lean to class 1."""
    return window_mean(signal, 10, 29) - window_mean(signal, 35, 49)
