"""Groups of rows read from a sorted partition, and connected components of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.sources.store import new_run_dir, write_and_reread

#: Bits of one stored bitmap, and of all bitmaps together: 32 MB at most, whatever the size of the tables.
BITMAP_BITS = 1 << 15
MOST_BITS = 1 << 28


def with_possible_matches(rows: DataFrame, ids: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """The rows of `rows` whose id is in `ids`, and a few others; none is lost.

    Both tables name the id in their first shared column. The ids set bits in bitmaps of bounded size, which every task gets.
    So a join that follows shuffles hardly more than the rows it keeps. Past some hundred million ids more rows pass.
    """
    column = next(c for c in ids.columns if c in rows.columns)
    bits = min(most_bits, max(BITMAP_BITS, 1 << (16 * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64(column), F.lit(bits))
    bucket, bit = (F.floor(place / BITMAP_BITS)).alias("__bucket"), place % BITMAP_BITS
    bitmaps = ids.select(bucket, bit.alias("__bit")).groupBy("__bucket").agg(F.bitmap_construct_agg("__bit").alias("__bits"))
    byte = F.expr("CAST(conv(hex(substring(__bits, CAST(__bit DIV 8 AS INT) + 1, 1)), 16, 10) AS INT)")
    is_set = byte.bitwiseAND(F.expr("shiftleft(1, CAST(__bit % 8 AS INT))")) != 0
    placed = rows.select("*", bucket, bit.alias("__bit"))
    return placed.join(F.broadcast(bitmaps), "__bucket").filter(is_set).select(*rows.columns)


def sorted_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a partition that is sorted by `keys`, one at a time, wherever the batches were cut."""
    waiting: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        values = frame[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(frame)]
        for first, last in zip(cuts, cuts[1:]):
            part = frame.iloc[first:last]
            if waiting and (waiting[-1][keys].iloc[-1].to_numpy() != part[keys].iloc[0].to_numpy()).any():
                yield waiting[0] if len(waiting) == 1 else pd.concat(waiting)
                waiting = []
            waiting.append(part)
    if waiting:
        yield waiting[0] if len(waiting) == 1 else pd.concat(waiting)


def connected_components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """The smallest node that each linked node can reach: (node, component), a row per node.

    `links` has two columns of longs; their order, repeated links and links to itself don't matter. Each round ties
    every node's larger neighbours, then its smaller ones, to the smallest neighbour, until only stars are left. The
    minimum of a node's neighbours is found before they are joined to it, so a node with very many neighbours is
    reduced within each task first. The minima are stored before the join; adaptive execution can then split the rows of
    such a node. Every round is written to the shared folder, so lost executors cost one round.
    """
    spark = links.sparkSession
    a, b = links.columns
    folder = new_run_dir(spark, "components")
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).filter("node <> to").distinct()
    edges = write_and_reread(edges, f"{folder}/0")
    state = None
    for i in range(1, most_rounds):
        both = edges.unionAll(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        least = write_and_reread(least, f"{folder}/least-{i}")
        larger = both.filter("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        larger = write_and_reread(larger.distinct(), f"{folder}/larger-{i}")
        lowest = write_and_reread(larger.groupBy("node").agg(F.min("to").alias("least")), f"{folder}/lowest-{i}")
        smaller = larger.join(lowest, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
        edges = write_and_reread(smaller.filter("node <> to").distinct(), f"{folder}/{i}")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            stars = edges.groupBy("node").agg(F.min("to").alias("component"))
            return stars.unionAll(stars.select(F.col("component").alias("node"), "component").distinct())
    raise RuntimeError(f"components were not settled after {most_rounds} rounds")
