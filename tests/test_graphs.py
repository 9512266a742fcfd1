"""Compare the graph operators with brute-force reference implementations."""

import random

import pyarrow as pa

from stockaudit.operators import graphs
from tests.builders import values

CHAIN_LENGTH = 256


def generate_edges():
    rng = random.Random(1)
    chain = [f"n{i:02d}" for i in rng.sample(range(CHAIN_LENGTH), CHAIN_LENGTH)]
    return [
        *[
            ("chain", source, target)
            for source, target in zip(["start", *chain], chain)
        ],
        *[("web", f"n{rng.randrange(30)}", f"n{rng.randrange(30)}") for _ in range(36)],
        *[("small", *edge) for edge in [("", "😀"), ("😀", ""), ("😀", "\uffff")]],
        *[("small", *edge) for edge in [("a", "a"), ("a\x00", "b"), ("c", "b")]],
    ]


EDGES = generate_edges()
ORIGINS = [
    ("chain", "start"),
    *[("web", node) for node in ("n1", "n2", "n3", "n20", "absent")],
    *[("small", node) for node in ("", "\uffff", "a\x00", "c")],
]


def table(rows, *columns):
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], pa.string())
            for index, name in enumerate(columns)
        }
    )


def propagate_min_labels(labels, edges, next_label):
    """Propagate labels along edges until convergence, keeping the minimum label per node."""
    while True:
        previous_labels = dict(labels)
        for graph, source, target in edges:
            if (graph, source) in labels:
                candidate = next_label(labels[graph, source])
                labels[graph, target] = min(
                    candidate, labels.get((graph, target), candidate)
                )
        if labels == previous_labels:
            return labels


def brute_force_components(edges):
    undirected_edges = [
        (graph, *endpoints)
        for graph, a, b in edges
        if a != b
        for endpoints in ((a, b), (b, a))
    ]
    roots = propagate_min_labels(
        {(graph, node): (graph, node) for graph, node, _ in undirected_edges},
        undirected_edges,
        lambda root: root,
    )
    return sorted(
        [(*node, root[1]) for node, root in roots.items() if node != root], key=repr
    )


def brute_force_origins(edges, origins):
    nearest = propagate_min_labels(
        {node: (0, node[1]) for node in origins},
        edges,
        lambda label: (label[0] + 1, label[1]),
    )
    return sorted(
        [(*node, origin, hops) for node, (hops, origin) in nearest.items() if hops],
        key=repr,
    )


def create_graph_dfs(spark, edges, origins=()):
    return map(
        spark.createDataFrame,
        (table(edges, "graph", "source", "target"), table(origins, "graph", "node")),
    )


def generate_random_graphs():
    """Return edges and origins for 400 small graphs of varying density, including self-loops and cycles."""
    rng, edges, origins = random.Random(2), [], []
    for graph in map(str, range(400)):
        nodes = ["", *"abcdefghijklmn"][: rng.randint(2, 15)]
        edges += [
            (graph, *rng.choices(nodes, k=2))
            for _ in range(rng.randrange(3 * len(nodes)))
        ]
        origins += [(graph, node) for node in rng.choices(nodes, k=rng.randrange(4))]
    return edges, origins


def test_connected_components_match_brute_force(spark):
    all_edges = EDGES + generate_random_graphs()[0]
    edges_df, _ = create_graph_dfs(spark, all_edges)
    assert values(graphs.connected_components(edges_df), "*") == brute_force_components(
        all_edges
    )


def test_nearest_origins_match_brute_force(spark):
    edges, origins = generate_random_graphs()
    nearest_df = graphs.find_nearest_origins(
        *create_graph_dfs(spark, EDGES + edges, ORIGINS + origins)
    )
    assert values(nearest_df, "*") == brute_force_origins(
        EDGES + edges, ORIGINS + origins
    )


def test_long_chain_with_inbound_and_outbound_branches_converges_in_few_iterations(
    spark, monkeypatch
):
    iterations = []
    original_bypassed = graphs._bypassed
    monkeypatch.setattr(
        graphs,
        "_bypassed",
        lambda *dfs: iterations.append(1) or original_bypassed(*dfs),
    )
    segments = [
        [
            (f"n{n}", f"n{n + 1}"),
            (f"a{n}", f"n{n}"),
            (f"b{n}", f"a{n}"),
            (f"n{n}", f"d{n}"),
        ]
        for n in range(256)
    ]
    edges = [("G", *edge) for segment in segments for edge in segment]
    origins = [("G", "n0")]
    assert values(
        graphs.find_nearest_origins(*create_graph_dfs(spark, edges, origins)), "*"
    ) == brute_force_origins(edges, origins)
    assert len(iterations) <= 12


def test_empty_edge_list_returns_no_nodes(spark):
    edges_df, origins_df = create_graph_dfs(spark, [], ORIGINS)
    assert (
        graphs.connected_components(edges_df).isEmpty()
        and graphs.find_nearest_origins(edges_df, origins_df).isEmpty()
    )
