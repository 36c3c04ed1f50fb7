"""Subtrees of made-up organisations that are deep, have cycles or units with several parents."""

from __future__ import annotations

import pytest

from veil.operators import org

CHAIN = [(f"c{i + 1}", f"c{i}") for i in range(23)]
EDGES = [
    ("c0", "c0"), *CHAIN, ("c5", "c20"),  # a deep chain whose root is its own parent, with a way back up
    ("left", "top"), ("right", "top"), ("low", "left"), ("low", "right"), ("low", "top"),  # one unit below three
    ("x", "y"), ("y", "x"),  # a cycle apart
]


@pytest.mark.parametrize(
    ("unit", "want"),
    [
        ("c0", {f"c{i}": i for i in range(24)}),
        ("c20", {"c20": 0, "c21": 1, "c22": 2, "c23": 3} | {f"c{i}": i - 4 for i in range(5, 20)}),
        ("top", {"top": 0, "left": 1, "right": 1, "low": 1}),
        ("x", {"x": 0, "y": 1}),
        ("low", {"low": 0}),
        ("nowhere", {}),
    ],
)
def test_every_unit_below_comes_once_with_its_least_depth(spark, unit, want):
    units = spark.createDataFrame([(*e, False) for e in EDGES], "org_id string, parent_org_id string, is_deleted boolean")
    rows = org.subtree_of(units, unit).collect()
    assert sorted((r.org_id, r.depth) for r in rows) == sorted(want.items())
