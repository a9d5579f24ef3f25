"""Array literals embedded in the query plan, for lookups without a join."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_array(values: Iterable[int]) -> Column:
    """Return a constant ``array<bigint>`` column.

    The values are sent to Spark as a single string rather than one expression each, and the
    optimizer constant-folds it into an array.
    """
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
