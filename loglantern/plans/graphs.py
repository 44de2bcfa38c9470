"""Graph algorithms as iterative joins. Intermediate results are staged to truncate lineage."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.plans.skew import (
    detect_hot_keys,
    null_safe_join,
    lookup_join,
    salted_join,
)
from loglantern.plans.staging import StagedTable, stage, stage_as_table

STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> StagedTable:
    """Label every ``node`` of the undirected edges ``(source, target)`` with its ``component``.

    Uses randomized contraction (Bögeholz, Brand and Todor, ICDE 2020): each iteration maps every
    node to the minimum of its neighbourhood under a new pseudo-random ordering. The graph shrinks
    by a constant factor each time, so even a long chain takes only O(log n) iterations.
    """
    mappings = []
    remaining_edges = _stage_simple_graph(edges)
    while remaining_edges.count or not mappings:
        mappings.append(
            _choose_representatives(remaining_edges.rows, seed=len(mappings))
        )
        remaining_edges = _stage_simple_graph(_contract(remaining_edges, mappings[-1]))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping.rows.toDF("member", "node"),
            labels,
            ["node"],
            spread_by=["member"],
            how="left",
            at_most=mapping.count,
        )
        labels = stage(
            joined.select("member", F.coalesce("component", "node")).toDF(
                "node", "component"
            )
        )
    return labels


def _stage_simple_graph(edges: DataFrame) -> StagedTable:
    """Drop self-loops, deduplicate undirected edges and stage the result."""
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    normalized = non_loop_edges.select(
        F.least("source", "target"), F.greatest("source", "target")
    )
    return stage_as_table(normalized.toDF("source", "target").distinct())


def _choose_representatives(edges: DataFrame, seed: int) -> StagedTable:
    def rank(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    min_node = F.when(rank("source") < rank("target"), F.col("source")).otherwise(
        F.col("target")
    )
    return stage(
        edges.select(
            F.explode(F.array("source", "target")).alias("node"),
            min_node.alias("first"),
        )
        .groupBy("node")
        .agg(F.min_by("first", rank("first")).alias("component"))
    )


def _contract(edges: StagedTable, mapping: StagedTable) -> DataFrame:
    """Replace both endpoints of every edge with their representatives.

    Edges of high-degree nodes are salted by their original endpoints, which are unique per edge.
    """
    endpoints, df = ["source", "target"], edges.rows
    for column in endpoints:
        df = lookup_join(
            df.withColumn("node", F.col(column)),
            mapping,
            ["node"],
            endpoints,
            at_most=edges.count,
        ).withColumnRenamed("component", f"new_{column}")
    return df.select("new_source", "new_target").toDF(*endpoints)


def shortest_hops(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``(origin, node, hops)`` for each node reachable from an origin.

    Runs a multi-source breadth-first search over edges ``(source, target)`` until no new node
    is found.
    """
    join_edges = _make_edge_joiner(
        stage(edges.select(F.col("source").alias("node"), "target")), "node"
    )
    visited = origins.select(
        "origin", F.col("origin").alias("node"), F.lit(0).alias("hops")
    )
    depth = 0
    while True:
        neighbours = join_edges(visited.filter(F.col("hops") == depth)).select(
            "origin", F.col("target").alias("node"), (F.col("hops") + 1).alias("hops")
        )
        distances = stage(
            visited.unionByName(neighbours)
            .groupBy("origin", "node")
            .agg(F.min("hops").alias("hops")),
            depth=F.max("hops"),
        )
        visited = distances.rows
        if distances.measures["depth"] != depth + 1:
            return visited.filter(F.col("hops") > 0)
        depth += 1


def page_rank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Run PageRank on edges ``(source, target, weight)`` and return ``(node, weight_in, score)``.

    Teleport and dangling-node mass is redistributed uniformly, so the scores sum to 1. That mass
    is held in a virtual node with a null id, so each iteration is just a join and a sum.
    """
    graph = stage(edges)
    nodes = stage(
        graph.rows.select("source", "weight", F.lit(0))
        .union(graph.rows.select("target", F.lit(0), "weight"))
        .toDF("source", "weight_out", "weight_in")
        .groupBy("source")
        .agg(
            F.sum("weight_out").alias("weight_out"),
            F.sum("weight_in").alias("weight_in"),
        )
    )
    transitions = _build_transition_matrix(graph, nodes, damping)
    join_edges = _make_edge_joiner(transitions, "source")
    scores = transitions.rows.filter("source IS NULL AND target IS NULL").select(
        "source", F.lit(1.0).alias("score")
    )
    for iteration in range(1, iterations + 1):
        incoming = (
            join_edges(scores)
            .groupBy("target")
            .agg(F.sum(F.col("score") * F.col("share")))
        )
        scores = incoming.toDF("source", "score")
        if iteration % STEPS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores = stage(scores).rows

    final_scores = stage(
        scores, parked=F.sum(F.when(F.col("source").isNull(), F.col("score")))
    )
    uniform_score = (
        final_scores.measures["parked"] / nodes.count if nodes.count else 0.0
    )
    return nodes.rows.join(final_scores.for_join(), "source", "left").select(
        F.col("source").alias("node"),
        "weight_in",
        (F.zeroifnull("score") + uniform_score).alias("score"),
    )


def _build_transition_matrix(
    graph: StagedTable, nodes: StagedTable, damping: float
) -> StagedTable:
    """Compute source-to-target transition probabilities.

    The virtual null node's outgoing probabilities are the average over all real nodes.
    """
    edge_probs = lookup_join(
        graph.rows, nodes, ["source"], ["target"], at_most=graph.count
    ).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("weight_out")).alias("share"),
    )
    teleport_prob = F.when(F.col("weight_out") > 0, 1 - damping).otherwise(1.0)
    transitions = edge_probs.union(
        nodes.rows.select("source", F.lit(None), teleport_prob)
    )
    mean_probs = transitions.groupBy("target").agg(F.sum("share") / nodes.count)
    return stage(transitions.union(mean_probs.select(F.lit(None), "*")))


def _make_edge_joiner(edges: StagedTable, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins per-node rows to their outgoing edges.

    The join strategy (broadcast or salted) is chosen once and reused for every iteration.
    """
    if edges.fits_broadcast():
        return lambda nodes: null_safe_join(nodes, edges.for_join(), [key])
    is_hot_key = detect_hot_keys(edges.rows, [key], edges.count)
    return lambda nodes: salted_join(edges.rows, nodes, [key], ["target"], is_hot_key)


def follow_chains(
    links: DataFrame, start_nodes: DataFrame, keys: Sequence[str]
) -> StagedTable:
    """Return each ``(*keys, node)`` reachable via ``(*keys, node, next)`` from one start per key.

    Links must point forward. Pointer jumping doubles their reach on each iteration, so a chain of
    length n takes log2(n) joins, and no task ever holds all rows of a key.

    While the links are too large to broadcast, unvisited nodes with no incoming link are pruned
    before each iteration, so the link table shrinks as chains merge.
    """
    join_keys = [*keys, "node"]
    visited = stage(start_nodes.select(*join_keys))
    jumps = stage(links.select(*join_keys, "next"))
    while True:
        successors = null_safe_join(jumps.rows, visited.for_join(), join_keys).select(
            *keys, "next"
        )
        next_visited = stage(visited.rows.union(successors).distinct())
        if next_visited.count == visited.count:
            return visited
        visited = next_visited
        if not jumps.fits_broadcast():
            jumps = stage(_filter_reachable_jumps(jumps.rows, visited.rows, keys))
        first_hop = jumps.rows.toDF(*keys, "start", "node")
        doubled = lookup_join(
            first_hop, jumps, join_keys, spread_by=["start"], at_most=jumps.count
        )
        jumps = stage_as_table(
            doubled.select(*keys, F.col("start").alias("node"), "next")
        )


def _filter_reachable_jumps(
    jumps: DataFrame, visited: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep jumps whose source node is visited or is the target of another jump."""
    referenced_nodes = visited.union(jumps.select(*keys, "next")).withColumn(
        "next", F.lit(None)
    )
    return (
        jumps.union(referenced_nodes)
        .groupBy(*keys, "node")
        .agg(F.when(F.count("*") > 1, F.max("next")).alias("next"))
        .filter(F.col("next").isNotNull())
    )
