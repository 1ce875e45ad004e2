"""Keeping costly per-row work in the projection that defines it.

Catalyst pushes a filter below a projection by copying the expressions the
filter reads into the filter itself. For a decoded message that copy repeats
the whole decode, and the JSON optimiser then splits the copied parse into
one parse per field: a filter on the decode status would parse each payload
188 times. A projection with a non-deterministic column is never crossed by
a pushed filter, so the columns that carry costly results are tied to
``spark_partition_id()``, which is never negative: their values do not change,
and filters read them after they are computed once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(column: Column) -> Column:
    """``column`` unchanged, evaluated where it is defined and not copied into
    filters above it."""
    return F.when(F.spark_partition_id() >= 0, column)
