"""Graph algorithms implemented as iterative joins and aggregations.

Iterations are checkpointed to shared storage, which truncates lineage and limits recomputation
after executor loss to the current step. Each algorithm runs to convergence regardless of path
length. No adjacency lists are built: messages to high-degree nodes are combined map-side, and joins
on their ids read plain tables on both sides, so adaptive execution can split skewed partitions.

Edges have the columns ``src`` and ``dst``; those with a null endpoint are ignored.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import join_on_keys
from gleanery.storage.scratch import WorkArea, WorkTable

_RANK_STEPS_PER_CHECKPOINT = 6
_MAX_EXTRAPOLATIONS = 2
_MAX_UNION_TABLES = 16


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute ``rank``, ``in_degree`` and ``out_degree`` for each ``node``. Ranks sum to 1.

    Edges are deduplicated, and dangling nodes distribute their rank evenly across all nodes.
    Iteration stops when the largest relative rank change between checkpoints is at most
    ``tolerance``.

    Closed cycles, such as two nodes that link only to each other, limit the convergence rate to the
    damping factor per step. When that rate is detected, the corresponding error term is removed by
    power extrapolation (Haveliwala, Kamvar, Klein, Manning and Golub, 2003).

    Edges and ranks stay on the executors. The driver receives only a few metrics per checkpoint.
    """
    if not 0 < damping < 1 or tolerance < 1e-12:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance be at least 1e-12"
        )
    work = WorkArea(edges.sparkSession, "page-rank")
    links = work.save(edges.select("src", "dst").dropna().distinct())
    initial_ranks = {"rank": F.lit(1.0), "_before": F.lit(0.0)}
    nodes = _save_ranks(work, _degrees(links.rows).withColumns(initial_ranks))
    if nodes.size == 0:
        return nodes.rows.drop("_before")

    edge_weight = F.try_divide(F.lit(damping), "out_degree")
    weights = _hint_shuffle_join(
        nodes.rows.select(F.col("node").alias("src"), edge_weight)
    )
    # Zero-weight self-loops keep nodes with no incoming edges in each step's result.
    loops = nodes.rows.filter("in_degree = 0").select("node", "node", F.lit(0.0))
    transitions = work.save(
        links.rows.join(weights, "src").union(loops).toDF("node", "dst", "share")
    )
    work.discard(links)

    rank = F.col("rank")
    rate = 0.0
    slowest_rate = damping**_RANK_STEPS_PER_CHECKPOINT
    num_extrapolations = 0
    while nodes.figures["change"] > tolerance:
        previous = nodes
        if (
            abs(rate / slowest_rate - 1) < 0.1
            and num_extrapolations < _MAX_EXTRAPOLATIONS
        ):
            estimate = (rank - slowest_rate * F.col("_before")) / (1 - slowest_rate)
            nodes = _save_ranks(
                work, nodes.rows.withColumn("rank", F.greatest(estimate, rank / 2))
            )
            num_extrapolations += 1
        else:
            nodes = _save_ranks(work, _iterate_ranks(nodes, transitions.rows, damping))
        rate = nodes.figures["change"] / previous.figures["change"]
        work.discard(previous)
    work.discard(transitions)
    return nodes.rows.withColumn("rank", rank / nodes.figures["total"]).drop("_before")


def _save_ranks(work: WorkArea, nodes: DataFrame) -> WorkTable:
    rank = F.col("rank")
    return work.save(
        nodes,
        total=F.sum(rank),
        stranded=F.sum(F.when(F.col("out_degree") == 0, rank).otherwise(0.0)),
        change=F.max(F.abs(F.col("_before") / rank - 1)),
    )


def _iterate_ranks(
    nodes: WorkTable, transitions: DataFrame, damping: float
) -> DataFrame:
    """Build the plan for several power iterations, keeping the starting ranks as ``_before``."""
    teleport_mass = (1 - damping) * nodes.figures["total"] + damping * nodes.figures[
        "stranded"
    ]
    # Scale ranks so that teleportation and dangling nodes together add exactly 1 to each node.
    scaled_rank = F.col("rank") * (nodes.size / teleport_mass)
    ranks = previous = nodes.rows.withColumn("rank", scaled_rank).drop("_before")
    for _ in range(_RANK_STEPS_PER_CHECKPOINT):
        contributions = join_on_keys(transitions, _hint_shuffle_join(ranks), ["node"])
        by_dst = contributions.groupBy(F.col("dst").alias("node"))
        ranks = by_dst.agg((F.sum(F.col("rank") * F.col("share")) + 1).alias("rank"))
    return previous.withColumnRenamed("rank", "_before").join(
        _hint_shuffle_join(ranks), "node"
    )


def _hint_shuffle_join(nodes: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast.

    Spark costs each broadcast independently, but an iterative job would send all ranks or edges
    through the driver at every step. A sort-merge join can also spill and split skewed partitions.
    """
    return nodes.hint("merge")


def _degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.unpivot([], ["src", "dst"], "end", "node")
    return endpoints.groupBy("node").agg(
        F.count_if(F.col("end") == "dst").alias("in_degree"),
        F.count_if(F.col("end") == "src").alias("out_degree"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node's id.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each node merges into
    the neighbour with the lowest hash, which shrinks any graph, including long chains, by a
    constant factor per iteration. The merges are then replayed in reverse order.
    """
    work = WorkArea(edges.sparkSession, "components")
    graph = work.save(edges.select("src", "dst").dropna().distinct())
    merges = []
    for iteration in count():
        neighbours = graph.rows.union(graph.rows.select("dst", "src"))
        src_key, dst_key = (
            F.struct(
                F.xxhash64(F.lit(iteration), name).alias("draw"),
                F.col(name).alias("id"),
            )
            for name in ("src", "dst")
        )
        representative = F.min(F.least(src_key, dst_key))["id"].alias("component")
        merges.append(
            work.save(
                neighbours.groupBy(F.col("src").alias("node")).agg(representative)
            )
        )
        previous = graph
        graph = work.save(_contract_edges(graph.rows, merges[-1].rows))
        work.discard(previous)
        if graph.size == 0:
            break

    labels = merges[-1].rows
    for merge in reversed(merges[:-1]):
        labels = merge.rows.join(
            labels.toDF("component", "_final"), "component", "left"
        ).select("node", F.coalesce("_final", "component").alias("component"))
    result = work.save(labels)
    work.discard(graph, *merges)
    return result.rows


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    relabelled = edges.join(merges.toDF("src", "a"), "src").join(
        merges.toDF("dst", "b"), "dst"
    )
    endpoints = F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")
    return relabelled.filter("a != b").select(*endpoints).distinct()


def tree_roots(parents: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` by following ``parent`` pointers.

    ``parents`` has one row per node. A node whose parent is null, unknown or itself is a root.
    Nodes whose ancestor chain enters a cycle get a null root and depth.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor,
    so a chain of length n takes log2(n) iterations. Only unresolved nodes are rewritten.
    """
    work = WorkArea(parents.sparkSession, "tree-roots")
    nodes = work.save(parents.select("node", "parent"))
    node_ids = nodes.rows.select(F.col("node").alias("parent"))
    children = work.save(
        nodes.rows.filter("parent != node").join(node_ids, "parent", "left_semi")
    )
    roots = nodes.rows.join(children.rows, "node", "left_anti")

    done = F.col("done")
    non_roots = children.rows.select(
        F.col("node").alias("parent"), F.lit(False).alias("done")
    )
    initial = children.rows.join(non_roots, "parent", "left").select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).alias("depth"),
        done.isNull().alias("done"),
    )
    checkpoints = [work.save(initial, arrived=F.count_if(done))]
    # Depths are contiguous, so if an iteration resolves no nodes, no later iteration will.
    while 0 < checkpoints[-1].figures["arrived"] < checkpoints[-1].size:
        ancestors = _current_ancestors(checkpoints).toDF(
            "root", "_root", "_depth", "_done"
        )
        updated = checkpoints[-1].rows.filter(~done).join(ancestors, "root")
        depth = F.col("depth") + F.col("_depth")
        updated = updated.select("node", "_root", depth, "_done").toDF(*initial.columns)
        checkpoints.append(work.save(updated, arrived=F.count_if(done)))

    descendants = _current_ancestors(checkpoints).select(
        "node", *(F.when(done, F.col(name)).alias(name) for name in ("root", "depth"))
    )
    return descendants.union(roots.select("node", "node", F.lit(0)))


def _current_ancestors(steps: list[WorkTable]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (step.rows.filter("done") for step in steps[:-1]),
        steps[-1].rows,
    )


def shortest_hops(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the shortest distance in ``hops`` to each ``node`` reachable from ``sources``.

    ``sources`` has the column ``node``. In the result, ``source`` is the smallest source id at that
    distance. Uses breadth-first search, and each iteration writes only newly visited nodes.
    """
    work = WorkArea(edges.sparkSession, "shortest-hops")
    links = work.save(
        edges.select(F.col("src").alias("node"), "dst").dropna().distinct()
    )
    initial = sources.select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("source")
    )
    levels = [work.save(initial.dropna().distinct())]
    while True:
        if len(levels) > _MAX_UNION_TABLES:
            *previous_levels, frontier = levels
            levels = [work.save(_union_tables(previous_levels)), frontier]
            work.discard(*previous_levels)
        neighbours = (
            links.rows.join(levels[-1].rows, "node")
            .groupBy(F.col("dst").alias("node"))
            .agg((F.min("hops") + 1).alias("hops"), F.min("source").alias("source"))
        )
        next_frontier = work.save(
            neighbours.join(_union_tables(levels), "node", "left_anti")
        )
        if next_frontier.size == 0:
            break
        levels.append(next_frontier)
    work.discard(links, next_frontier)
    return _union_tables(levels)


def _union_tables(tables: list[WorkTable]) -> DataFrame:
    return reduce(DataFrame.union, (table.rows for table in tables))
