"""Array, map and nested-value expressions of the report layer (NULL-safe, all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_distinct_non_null(arr: Column) -> Column:
    """Distinct non-NULL elements in ascending byte order; a NULL array gives an empty one."""
    return F.array_sort(F.array_distinct(F.filter(F.coalesce(arr, F.array().cast("array<string>")), lambda x: x.isNotNull())))


def count_matching(arr: Column, pred) -> Column:
    """Number of elements satisfying ``pred``; NULL when the array is NULL."""
    return F.size(F.filter(arr, pred))


def map_value(m: Column, key: str) -> Column:
    """Value of ``key`` in a map column, NULL when absent."""
    return F.try_element_at(m, F.lit(key))


def masked_text(masked: Column, value: Column) -> Column:
    """'****' for a masked cell, else the value as text (NULL stays NULL)."""
    return F.when(masked, F.lit("****")).otherwise(value.cast("string"))
