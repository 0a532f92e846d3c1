"""Test graph algorithms against reference implementations on hubs, long chains and cycles."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from gleanery.operators import graphs
from gleanery.plans import posts, posts_sql
from gleanery.storage.scratch import WorkArea
from tests.support import (
    assert_rows_equal,
    data_folder,
    describe_executed_plan,
    collect_rows,
    run_sql,
)

EDGES = "src string, dst string"


def make_chain_edges(prefix: str, length: int) -> list[tuple[str, str]]:
    return [(f"{prefix}{n}", f"{prefix}{n + 1}") for n in range(length)]


def assert_page_ranks(actual: dict[str, tuple], edges: list[tuple[str, str]]) -> None:
    """Check each node's rank and degrees against a direct solution of the PageRank linear system."""
    index = {
        node: n
        for n, node in enumerate(sorted({node for edge in edges for node in edge}))
    }
    adjacency = np.zeros((len(index), len(index)))
    for src, dst in edges:
        adjacency[index[dst], index[src]] = 1
    out_degree = adjacency.sum(axis=0)
    transitions = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(index)
    )
    ranks = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transitions, np.full(len(index), 0.15)
    )
    assert actual.keys() == index.keys()
    for node, n in index.items():
        expected = (ranks[n] / len(index), adjacency[n].sum(), out_degree[n])
        assert actual[node] == pytest.approx(expected, rel=1e-7)


def test_page_rank_with_cycles_hub_and_dangling_nodes(spark):
    edges = [
        ("a", "b"),
        ("b", "a"),
        ("c0", "a"),
        ("c0", "a"),
        *make_chain_edges("c", 8),
        ("c8", "c6"),
    ]
    edges += [(f"fan{n}", "hub") for n in range(30)]
    ranks_df = graphs.page_rank(spark.createDataFrame([*edges, ("a", None)], EDGES))
    rows = collect_rows(ranks_df.select("node", "rank", "in_degree", "out_degree"))
    assert_page_ranks({row[0]: row[1:] for row in rows}, edges)


def test_mention_influence_matches_reference_page_rank(spark, awkward_folder):
    for folder in (data_folder("sf0.01"), awkward_folder):
        actual = {
            row[0]: row[1:]
            for row in collect_rows(posts.mention_influence_rank(spark, folder))
        }
        assert_page_ranks(actual, run_sql(posts_sql.MENTION_EDGES, folder)[1])


def test_page_rank_does_not_broadcast_ranks_or_edges(spark, monkeypatch):
    original_save, plan_nodes = WorkArea.save, []

    def spy_save(work_area, df, **metrics):
        plan_nodes.extend(describe_executed_plan(df))
        return original_save(work_area, df, **metrics)

    monkeypatch.setattr(WorkArea, "save", spy_save)
    edges = [*make_chain_edges("c", 3), *((f"fan{n}", "c0") for n in range(30))]
    ranks_df = graphs.page_rank(spark.createDataFrame(edges, EDGES))
    rows = collect_rows(ranks_df.select("node", "rank", "in_degree", "out_degree"))
    assert_page_ranks({row[0]: row[1:] for row in rows}, edges)
    assert [plan_node for plan_node in plan_nodes if "Join" in plan_node]
    assert not [
        plan_node for plan_node in plan_nodes if plan_node.startswith("Broadcast")
    ]


def test_page_rank_of_empty_graph(spark):
    assert graphs.page_rank(spark.createDataFrame([], EDGES)).isEmpty()


def test_connected_components_with_long_chain_hub_and_small_subgraphs(spark):
    subgraphs = [
        make_chain_edges("long", 1500),
        [("hub", f"spoke{n}") for n in range(500)],
        [*make_chain_edges("ring", 9), ("ring9", "ring0")],
        [("alone", "alone")],
        *([(f"p{n}", f"q{n}")] * 2 for n in range(20)),
    ]
    edges = [edge for subgraph in subgraphs for edge in subgraph]
    components_df = graphs.connected_components(spark.createDataFrame(edges, EDGES))
    nodes_by_component = {}
    for node, component in collect_rows(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    expected = ({node for edge in subgraph for node in edge} for subgraph in subgraphs)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_tree_roots_with_deep_trees_and_cycles(spark):
    parents = dict(
        [
            *make_chain_edges("deep", 700),
            *make_chain_edges("ring", 5),
            *make_chain_edges("tail", 40),
        ]
    )
    parents.update({"ring5": "ring0", "tail40": "ring2", "self": "self", "top": None})
    parents.update({f"leaf{n}": "self" for n in range(50)})

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] == node or parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    parents_df = spark.createDataFrame(
        list(parents.items()), "node string, parent string"
    )
    assert_rows_equal(
        graphs.tree_roots(parents_df),
        [(node, *find_root_and_depth(node)) for node in parents],
    )


def test_shortest_hops_picks_nearest_source_and_breaks_ties_by_smallest_id(spark):
    rng = Random(5)
    edges = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(120)]
    edges += [
        ("n1", "far0"),
        *make_chain_edges("far", 20),
        ("far20", "n2"),
        ("unreached", "n1"),
    ]
    sources = ["n2", "n1", "isolated"]
    expected = {source: (0, source) for source in sources}
    for _ in edges:
        for src, dst in edges:
            if src in expected:
                candidate = (expected[src][0] + 1, expected[src][1])
                expected[dst] = min(candidate, expected.get(dst, candidate))
    sources_df = spark.createDataFrame(
        [(source,) for source in sources * 2], "node string"
    )
    result_df = graphs.shortest_hops(spark.createDataFrame(edges, EDGES), sources_df)
    assert_rows_equal(
        result_df,
        [(node, *hops_and_source) for node, hops_and_source in expected.items()],
    )
