"""Graph algorithms implemented as iterative joins.

Each converges in a number of iterations logarithmic in the longest path, avoids all-pairs joins
within a group, and checkpoints its latest iteration to the shared directory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.relational import skew_join
from martwright.workspace import IterationStore, materialize


def edges_by_shared_key(node_keys: DataFrame) -> DataFrame:
    """Build an edge from each node that shares a key to the lowest node with that key.

    `node_keys` has the columns `node` and `key`, and is scanned twice.
    """
    shared_keys = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("lowest"), F.max("node").alias("highest"))
        .filter("lowest < highest")
    )
    return skew_join(node_keys, shared_keys, "key", "inner").select("node", "lowest")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the lowest node in its connected component.

    `edges` has two id columns. Implements the alternating large-star/small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    checkpoints = IterationStore()
    edges, metrics = checkpoints.store(
        edges.filter("high > low").distinct(), moved=F.count("*")
    )
    while metrics["moved"]:
        large_star = skew_join(
            edges, _find_min_neighbours(edges, as_key="low"), "low"
        ).select(
            "high",
            F.coalesce("lowest", "low").alias("low"),
            F.isnotnull("lowest").alias("moved"),
        )
        is_min_neighbour = F.col("low") == F.col("lowest")
        small_star = (
            skew_join(
                large_star, _find_min_neighbours(large_star, as_key="high"), "high"
            )
            .groupBy(
                F.when(is_min_neighbour, F.col("high"))
                .otherwise(F.col("low"))
                .alias("high"),
                F.col("lowest").alias("low"),
            )
            .agg(F.bool_or(F.col("moved") | ~is_min_neighbour).alias("moved"))
        )
        edges, metrics = checkpoints.store(small_star, moved=F.count_if("moved"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of every `node`, using pointer jumping.

    `parents` has one row per `node`, with its `parent`. A node whose parent is null or unknown is
    a root. Nodes in a cycle, or leading into one, get a null root and depth. Each iteration
    doubles the distance covered by a node's ancestor pointer.
    """
    is_root = F.isnull("parent")
    pointers = _with_known_parents(parents).select(
        "node",
        F.coalesce("parent", "node").alias("ancestor"),
        (~is_root).cast("bigint").alias("steps"),
        is_root.alias("arrived"),
    )
    checkpoints = IterationStore()
    prev_unresolved_count = None
    while True:
        pointers, metrics = checkpoints.store(
            pointers, under_way=F.count_if(~F.col("arrived"))
        )
        if metrics["under_way"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = metrics["under_way"]
        next_hops = pointers.toDF(
            "ancestor", "next_ancestor", "next_steps", "next_arrived"
        )
        advanced = skew_join(
            pointers.filter("NOT arrived"), next_hops, "ancestor"
        ).select(
            "node",
            "next_ancestor",
            F.col("steps") + F.col("next_steps"),
            "next_arrived",
        )
        pointers = pointers.filter("arrived").union(advanced)
    return pointers.select(
        "node",
        F.when(F.col("arrived"), F.col("ancestor")).alias("root"),
        F.when(F.col("arrived"), F.col("steps")).cast("int").alias("depth"),
    )


def aggregate_subtrees(parents: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum `measures` over each node and all of its descendants.

    `parents` has the same schema as in `find_roots`, plus the measure columns. Each node is
    counted once, so all nodes in a cycle have the same total.

    After k iterations a node holds the totals of the nodes fewer than 2^k levels below it, and
    `parent` is its 2^k-th ancestor. Once the set of these ancestors stops shrinking, it contains
    exactly the nodes on cycles. Those are labelled with the lowest id visited and assigned their
    component's total.
    """
    nodes = materialize(_with_known_parents(parents))
    state = nodes.withColumn("lowest", F.col("parent"))
    checkpoints = IterationStore()
    prev_ancestor_count = None
    while True:
        state, metrics = checkpoints.store(
            _pointer_jump(state, measures),
            ancestors=F.count_if("is_ancestor"),
            unnamed=F.count_if(F.col("is_ancestor") & F.col("lowered")),
            under_way=F.count("parent"),
        )
        if not metrics["under_way"]:
            return state.select("node", *measures)
        if metrics["ancestors"] == prev_ancestor_count and not metrics["unnamed"]:
            non_cycle_totals = state.filter("NOT is_ancestor").select("node", *measures)
            return non_cycle_totals.unionByName(
                _aggregate_cycles(nodes, state, measures)
            )
        prev_ancestor_count = metrics["ancestors"]


def _pointer_jump(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each node's totals to its `parent`, then point the node at its grandparent."""
    next_hops = state.selectExpr(
        "node AS parent", "parent AS next_parent", "lowest AS next_lowest"
    )
    advanced = skew_join(state, next_hops, "parent").select(
        "node",
        F.col("next_parent").alias("parent"),
        F.least("lowest", "next_lowest").alias("lowest"),
        (F.col("next_lowest") < F.col("lowest")).alias("lowered"),
        *measures,
    )
    child_totals = state.filter("parent IS NOT NULL").selectExpr(
        "parent AS node", *measures
    )
    return (
        advanced.unionByName(child_totals, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *[F.max(name).alias(name) for name in ("parent", "lowest", "lowered")],
            (F.count("*") > 1).alias("is_ancestor"),
            *_sum_columns(measures),
        )
    )


def _aggregate_cycles(
    nodes: DataFrame, state: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """For each node on a cycle, sum `measures` over all nodes in or leading into that cycle."""
    cycles = state.filter("is_ancestor").selectExpr("node", "lowest AS cycle")
    unresolved = nodes.drop("parent").join(
        state.select("node", "parent").dropna(), "node"
    )
    members = skew_join(unresolved, cycles.toDF("parent", "cycle"), "parent")
    return skew_join(
        cycles, members.groupBy("cycle").agg(*_sum_columns(measures)), "cycle"
    ).drop("cycle")


def _sum_columns(measures: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in measures]


def _find_min_neighbours(edges: DataFrame, as_key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(as_key, "lowest")


def _with_known_parents(parents: DataFrame) -> DataFrame:
    node_ids = parents.select(
        F.col("node").alias("parent"), F.col("node").alias("known")
    )
    return (
        skew_join(parents, node_ids, "parent")
        .withColumn("parent", F.col("known"))
        .drop("known")
    )
