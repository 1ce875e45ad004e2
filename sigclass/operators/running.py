"""Running totals and running maxima along an ordered column, distributed.

A window ``partitionBy(keys).orderBy(order)`` sends every row of a key to one
task, so a key that holds a third of the data (or a global order with no key
at all) becomes one task's work. Instead the order column is cut into ranges
at approximate quantiles; each range is summed on its own, a small table of
per-range totals gives each range its offset, and the window runs only inside
``(keys, range)``. There are as many ranges as the rows need, so the largest task
stays the same size as tables grow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_range"
#: Rows of a range, about.
ROWS_PER_RANGE = 250_000


def range_buckets(df: DataFrame, order: str, buckets: int | None = None, rel_error: float | None = None) -> DataFrame:
    """Add the integer column ``_range``: which quantile range of ``order`` a row is in.
    Without ``buckets``, ranges of about ``ROWS_PER_RANGE`` rows are made.

    The boundaries come from ``approxQuantile``: at most ``buckets - 1``
    numbers reach the driver, however large the data.
    """
    if buckets is None:
        buckets = -(-df.count() // ROWS_PER_RANGE)
    if buckets <= 1:
        return df.withColumn(_BUCKET, F.lit(0))
    err = rel_error if rel_error is not None else 1.0 / (10 * buckets)
    probs = [i / buckets for i in range(1, buckets)]
    edges = sorted({e for e in df.approxQuantile(order, probs, err) if e == e})
    if not edges:
        return df.withColumn(_BUCKET, F.lit(0))
    splits = [float("-inf"), *edges, float("inf")]
    src = f"{_BUCKET}_in"
    out = f"{_BUCKET}_d"
    bucketed = Bucketizer(splits=splits, inputCol=src, outputCol=out, handleInvalid="keep").transform(
        df.withColumn(src, F.col(order).cast("double"))
    )
    return bucketed.withColumn(_BUCKET, F.col(out).cast("int")).drop(src, out)


def join_groups(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join two tables of the same groups on ``keys``. A NULL key is a group like
    any other, as in ``groupBy``."""
    other = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys))
    return left.join(other, same, how).drop(*(f"_right_{k}" for k in keys))


def running(
    df: DataFrame,
    keys: list[str],
    order: str,
    values: list[str],
    how: str = "sum",
    inclusive: bool = False,
    buckets: int | None = None,
    suffix: str = "_before",
) -> DataFrame:
    """For every row add ``<value><suffix>``: the sum (or maximum) of ``value``
    over the rows of the same ``keys`` whose ``order`` is smaller (or equal,
    when ``inclusive``). ``order`` must be unique within a key.

    Sums start at 0; a maximum with nothing before it is NULL.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    if not keys:
        out = running(df.withColumn("_all", F.lit(0)), ["_all"], order, values, how, inclusive, buckets, suffix)
        return out.drop("_all")
    agg = F.sum if how == "sum" else F.max
    b = range_buckets(df, order, buckets)

    per_range = b.groupBy(*keys, _BUCKET).agg(*[agg(v).alias(f"_tot_{v}") for v in values])
    before_range = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *keys, _BUCKET, *[agg(f"_tot_{v}").over(before_range).alias(f"_off_{v}") for v in values]
    )

    upto = 0 if inclusive else -1
    inside = Window.partitionBy(*keys, _BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, upto)
    within = b.select("*", *[agg(v).over(inside).alias(f"_in_{v}") for v in values])

    joined = join_groups(within, offsets, [*keys, _BUCKET])
    out = []
    for v in values:
        off, inn = F.col(f"_off_{v}"), F.col(f"_in_{v}")
        if how == "sum":
            total = F.coalesce(off, F.lit(0)) + F.coalesce(inn, F.lit(0))
        else:
            total = F.greatest(off, inn)
        out.append(total.alias(f"{v}{suffix}"))
    drop = [_BUCKET] + [f"_off_{v}" for v in values] + [f"_in_{v}" for v in values]
    return joined.select("*", *out).drop(*drop)
