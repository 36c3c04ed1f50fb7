"""Organisation tree: live edges, ancestor closure and subtrees.

The subtree of one unit is computed breadth first, several levels to a job.
Each level keeps one row per pair with its least depth, so nothing multiplies
where units have several parents, and self-loops and cycles add no pairs.

The closure of the whole tree is computed by path doubling: each round joins
the pairs found so far with themselves, so after k rounds every pair joined
by a path of at most 2^k edges is known, with its least depth.  A tree of
depth D needs about log2(D) + 1 rounds instead of D.  Every round's result is
checkpointed to the shared checkpoint folder, which keeps the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.operators.access_sql import with_access
from veil.sources.store import checkpoint_root, new_run_dir, write_and_reread
from veil.sources.tables import Source


# Levels of a subtree that the first job and each later one follow.
FIRST_HOPS = 2
HOPS_PER_JOB = 8


def edges_not_deleted(org_units: DataFrame) -> DataFrame:
    """Distinct (org_id, parent_org_id) of rows whose flag is not true (NULL counts as live)."""
    return (
        org_units.filter(~F.coalesce(F.col("is_deleted"), F.lit(False)))
        .select("org_id", "parent_org_id")
        .distinct()
    )


def edges_confirmed_live(org_units: DataFrame) -> DataFrame:
    """Distinct (org_id, parent_org_id) of rows whose flag is exactly false (NULL excluded)."""
    return org_units.filter(F.col("is_deleted") == F.lit(False)).select("org_id", "parent_org_id").distinct()


def reach(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """All (start, node, depth) with node reachable from start by following ``edges`` (src -> dst), least depth.

    ``seeds`` holds (start, node) pairs at depth 0.  A job follows several
    edges at once, few at first as most units have no units below them.  The
    loop ends when no node is as deep as the edges followed so far; self-loops
    and cycles only lead to nodes already known at a lesser depth.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    step = edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct().checkpoint()
    found = seeds.select("start", "node").distinct().withColumn("depth", F.lit(0))
    stay = F.struct("node", "depth")
    go_on = F.struct(F.col("dst").alias("node"), (F.col("depth") + 1).alias("depth"))
    followed = 0
    while True:
        hops = HOPS_PER_JOB if followed else FIRST_HOPS
        for _ in range(hops):
            found = (
                found.join(step, found["node"] == step["src"], "left")
                .select("start", F.inline(F.array(stay, go_on)))
                .filter(F.col("node").isNotNull())
                .groupBy("start", "node")
                .agg(F.min("depth").alias("depth"))
            )
        found = found.checkpoint()
        followed += hops
        deepest = found.agg(F.max("depth")).first()[0]
        if deepest is None or deepest < followed:
            return found


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("org_id").alias("n")).union(edges.select(F.col("parent_org_id").alias("n"))).distinct()


def closure_by_doubling(step: DataFrame, nodes: DataFrame) -> DataFrame:
    """All (start, node, depth) over ``step`` edges (src -> dst), least depth, each node with itself at 0.

    The loop ends when a round adds no pair and lowers no depth: pairs only
    accumulate and depths only fall, so an unchanged count and depth sum
    mean the closure is complete.
    """
    spark = step.sparkSession
    checkpoint_root(spark)
    edges = step.filter(F.col("src") != F.col("dst")).select(
        F.col("src").alias("start"), F.col("dst").alias("node"), F.lit(1).alias("depth")
    )
    selves = nodes.select(F.col("n").alias("start"), F.col("n").alias("node"), F.lit(0).alias("depth"))
    found = (
        selves.unionByName(edges).groupBy("start", "node").agg(F.min("depth").alias("depth")).checkpoint()
    )
    size = found.agg(F.count(F.lit(1)).alias("n"), F.sum("depth").alias("d")).first()
    while True:
        a, b = found.alias("a"), found.alias("b")
        longer = a.join(b, F.col("a.node") == F.col("b.start")).select(
            F.col("a.start").alias("start"), F.col("b.node").alias("node"),
            (F.col("a.depth") + F.col("b.depth")).alias("depth"),
        )
        nxt = found.unionByName(longer).groupBy("start", "node").agg(F.min("depth").alias("depth")).checkpoint()
        now = nxt.agg(F.count(F.lit(1)).alias("n"), F.sum("depth").alias("d")).first()
        if (now.n, now.d) == (size.n, size.d):
            return nxt
        found, size = nxt, now


def closure_of(org_units: DataFrame) -> DataFrame:
    """Ancestor closure over confirmed-live edges: (org_id, ancestor_id, depth), self at depth 0."""
    edges = edges_confirmed_live(org_units)
    up = edges.select(F.col("org_id").alias("src"), F.col("parent_org_id").alias("dst"))
    return closure_by_doubling(up, _nodes(edges)).select(
        F.col("start").alias("org_id"), F.col("node").alias("ancestor_id"), F.col("depth").cast("int").alias("depth")
    )


def subtree_of(org_units: DataFrame, unit: str) -> DataFrame:
    """Units from which ``unit`` is reachable over confirmed-live edges: (org_id, depth)."""
    edges = edges_confirmed_live(org_units)
    seeds = _nodes(edges).filter(F.col("n") == F.lit(unit)).select(F.col("n").alias("start"), F.col("n").alias("node"))
    down = edges.select(F.col("parent_org_id").alias("src"), F.col("org_id").alias("dst"))
    return reach(down, seeds).select(F.col("node").alias("org_id"), F.col("depth").cast("int").alias("depth"))


def org_live_edges(spark: SparkSession, source: str) -> DataFrame:
    """Organisation edges that count as live (a NULL delete flag counts as live)."""
    return edges_not_deleted(Source(spark, source).table("org_units"))


def org_closure_build(spark: SparkSession, source: str, run_id: str | None = None) -> DataFrame:
    """Build and write the ancestor closure of the organisation tree; return the stored table."""
    closure = closure_of(Source(spark, source).table("org_units"))
    return write_and_reread(closure, f"{new_run_dir(spark, 'org_closure_build', run_id)}/org_closure")


def org_subtree(spark: SparkSession, source: str, unit: str | None = None) -> DataFrame:
    """Every unit in the subtree of ``unit`` (default: the tree's root unit), itself included."""
    org_units = Source(spark, source).table("org_units")
    if unit is None:
        unit = default_root_unit(org_units)
    return subtree_of(org_units, unit)


def org_children(spark: SparkSession, source: str, unit: str | None = None) -> DataFrame:
    """Units one level below ``unit`` over confirmed-live edges (default: the root unit); a self-loop lists the unit itself."""
    org_units = Source(spark, source).table("org_units")
    if unit is None:
        unit = default_root_unit(org_units)
    return edges_confirmed_live(org_units).filter(F.col("parent_org_id") == F.lit(unit)).select("org_id", "parent_org_id")


def default_root_unit(org_units: DataFrame) -> str | None:
    """The smallest unit that is its own live parent (the tree's root self-loop)."""
    row = (
        edges_confirmed_live(org_units)
        .filter(F.col("org_id") == F.col("parent_org_id"))
        .agg(F.min("org_id").alias("u"))
        .collect()[0]
    )
    return row["u"]


# Reference SQL for the org jobs.
ORG_LIVE_EDGES_SQL = (
    "SELECT DISTINCT org_id, parent_org_id FROM org_units WHERE is_deleted IS NOT TRUE"
)
ORG_CLOSURE_SQL = with_access("SELECT org_id, ancestor_id, depth FROM closure")
ORG_SUBTREE_OF_ROOT_SQL = with_access(
    "SELECT c.org_id, c.depth FROM closure c WHERE c.ancestor_id = "
    "(SELECT min(org_id) FROM org_edges WHERE org_id = parent_org_id)"
)
ORG_CHILDREN_OF_ROOT_SQL = """
SELECT DISTINCT org_id, parent_org_id FROM org_units
WHERE is_deleted = false
  AND parent_org_id = (SELECT min(org_id) FROM org_units WHERE is_deleted = false AND org_id = parent_org_id)
"""
