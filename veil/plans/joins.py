"""Existence joins and membership in lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_existence_flag(left: DataFrame, keys: DataFrame, pairs: list[tuple[str, str]], flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``keys`` holds a row equal to this row on ``pairs``.

    ``pairs`` are (left column, keys column).  The key side is reduced to its
    distinct keys before a left join, so the join never multiplies rows; NULL
    keys never match.  This is the explicit form of ``EXISTS`` under an ``OR``.
    """
    tmp = [f"__{flag}_k{i}" for i in range(len(pairs))]
    marker = f"__{flag}_hit"
    right = keys.select(*[F.col(r).alias(t) for (_, r), t in zip(pairs, tmp)]).distinct().withColumn(marker, F.lit(True))
    cond = None
    for (l, _), t in zip(pairs, tmp):
        c = left[l] == right[t]
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, "left")
    return joined.withColumn(flag, F.coalesce(F.col(marker), F.lit(False))).drop(marker, *tmp)


def null_safe_in(value: Column, items: list) -> Column:
    """``value IN items`` over Python literals, with NULL items dropped (they match nothing)."""
    kept = [i for i in items if i is not None]
    if not kept:
        return F.lit(False)
    return value.isin(kept)
