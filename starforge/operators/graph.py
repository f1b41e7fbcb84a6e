"""Graph operators over edge tables, as iterative DataFrame jobs.

Each round is a join and an aggregate over the edge table; rounds stop when
nothing changes. Every round's result is checkpointed to the shared checkpoint
folder, which cuts the lineage (so plans stay small however many rounds run)
and lets a lost executor's work be recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import cut_lineage


def _cut(df: DataFrame) -> DataFrame:
    return cut_lineage(df)


def _to_lowest(links: DataFrame, upward: bool) -> DataFrame:
    """Re-links the neighbours ``v`` of each node ``u`` to the lowest node among them and ``u``.

    ``upward`` moves only neighbours above ``u``, else those below it and ``u`` itself.
    """
    lowest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = links.join(lowest, "u")
    if upward:
        moved = moved.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(lowest.toDF("u", "v"))
    return moved.filter(F.col("u") != F.col("v")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, component_id) for each node of an edge table (src, dst), by alternating stars.

    Each round links every node's larger neighbours to its lowest one, then does so
    with its smaller neighbours, until each component is a star around its lowest
    node. The number of rounds grows with the logarithm of the component's size, not
    with its diameter, and no round has more links than the one before.
    """
    links = _cut(edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                 .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
                 .distinct())
    state = None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first()
        if found == state:
            break
        state = found
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = _cut(_to_lowest(_to_lowest(both, upward=True), upward=False))
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct()))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (either
    direction). Returns (node, component_id, component_size), where the
    component id is the smallest node of the component.
    """
    labels = _cut(nodes.select("node").filter(F.col("node").isNotNull()).distinct()
                  .join(component_roots(edges), "node", "left")
                  .select("node", F.coalesce("component_id", "node").alias("component_id")))
    sizes = labels.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component_id").select("node", "component_id", "component_size")


def _extend(pairs: DataFrame, steps: DataFrame, group: str, length: int) -> DataFrame:
    """Each of ``pairs`` followed by a path of exactly ``length`` steps."""
    a, b = pairs.alias("a"), steps.alias("b")
    return (a.join(b, (F.col(f"a.{group}") == F.col(f"b.{group}")) & (F.col("a.anc") == F.col("b.node")))
            .select(F.col(f"a.{group}").alias(group), F.col("a.node").alias("node"), F.col("b.anc").alias("anc"),
                    (F.col("a.d") + length).alias("d")))


def dag_depth_and_ancestors(nodes: DataFrame, edges: DataFrame, group: str) -> DataFrame:
    """Longest distance to a root and number of ancestors of each node, within
    independent groups (one graph per ``group`` value).

    ``nodes`` has (group, node); ``edges`` has (group, child, parent) with both
    ends among the group's nodes. A node on a cycle, or reachable from one by
    following parents, gets null depth and ancestors.

    Paths of exactly 1, 2, 4, ... steps are kept apart from all ancestors found so
    far and extend them: a chain takes rounds by the logarithm of its length, and
    rows by its square, which is what its ancestors number.
    """
    def spread(steps: DataFrame, cyclic: bool) -> DataFrame:
        """All (node, ancestor) pairs with the longest distance; in graphs with cycles, any distance."""
        found, length = steps.withColumn("d", F.lit(1)), 1
        while True:
            longer = _extend(found, steps, group, length)
            if cyclic:
                fresh = _cut(longer.dropDuplicates([group, "node", "anc"]).join(found, [group, "node", "anc"], "left_anti"))
                if fresh.isEmpty():
                    return found
                found = _cut(found.unionByName(fresh))
            elif steps.isEmpty():
                return found
            else:
                found = _cut(found.unionByName(longer).groupBy(group, "node", "anc").agg(F.max("d").alias("d")))
            steps = _cut(_extend(steps.withColumn("d", F.lit(0)), steps, group, 0).drop("d").distinct())
            length *= 2

    links = _cut(edges.select(group, F.col("child").alias("node"), F.col("parent").alias("anc")).distinct())
    reach = spread(links, cyclic=True)
    looped = reach.filter(F.col("node") == F.col("anc")).select(group, "node").distinct()
    tainted = _cut(reach.join(looped.withColumnRenamed("node", "anc"), [group, "anc"])
                   .select(group, "node").unionByName(looped).distinct())
    apart = _cut(links.join(tainted, [group, "node"], "left_anti"))
    per_node = spread(apart, cyclic=False).groupBy(group, "node").agg(
        F.max("d").alias("depth"), F.count("*").alias("ancestors"))
    out = (nodes.select(group, "node").distinct()
           .join(per_node, [group, "node"], "left")
           .join(tainted.withColumn("bad", F.lit(True)), [group, "node"], "left"))
    clean = F.col("bad").isNull()
    return out.select(
        group, "node",
        F.when(clean, F.coalesce("depth", F.lit(0))).cast("int").alias("depth"),
        F.when(clean, F.coalesce("ancestors", F.lit(0))).cast("int").alias("ancestors"))
