"""Connected components and nearest-origin search over many independent graphs, using iterative joins.

Edges have the non-null columns ``graph``, ``source`` and ``target``. No graph has to fit in a single task.
Each iteration is materialized to shared storage and continues only with the graphs that have not
converged. The number of edges never grows.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from stockaudit.operators.skew import lookup
from stockaudit.sources.scratch import Materializer, materialize, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` connected to a smaller one, with the smallest node (``root``) of its component.

    Edges are rewired until each component is a star around its root, using the alternating algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain takes a logarithmic
    number of iterations.
    """
    ordered_edges = edges.selectExpr(
        "graph", "greatest(source, target) AS high", "least(source, target) AS low"
    )
    with scratch_tables(edges.sparkSession) as materializer:
        edges, converged_dfs = (
            materializer(ordered_edges.filter("high <> low").distinct()),
            [],
        )
        while not (
            active_graphs := materializer(_find_non_star_graphs(edges))
        ).isEmpty():
            converged_dfs.append(lookup(edges, active_graphs, ["graph"], "left_anti"))
            edges = lookup(edges, active_graphs, ["graph"], "left_semi")
            edges = _small_star(_large_star(edges, materializer), materializer)
        star_edges = reduce(DataFrame.unionByName, converged_dfs, edges)
        return materialize(
            star_edges.selectExpr("graph", "high AS node", "low AS root")
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("graph", "high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest of that node and its neighbours."""
    joined_df = lookup(
        edges,
        materializer(_min_neighbours(edges).withColumnRenamed("high", "low")),
        ["graph", "low"],
    )
    return materializer(
        joined_df.selectExpr("graph", "high", "coalesce(lowest, low) AS low").distinct()
    )


def _small_star(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined_df = lookup(edges, materializer(_min_neighbours(edges)), ["graph", "high"])
    return materializer(
        joined_df.selectExpr(
            "graph", "IF(low = lowest, high, low) AS high", "lowest AS low"
        ).distinct()
    )


def _find_non_star_graphs(edges: DataFrame) -> DataFrame:
    """Return the graphs in which some node has a smaller neighbour and a degree above 1."""
    endpoints_df = edges.unpivot("graph", ["high", "low"], "end", "node")
    degrees_df = endpoints_df.groupBy("graph", "node").agg(
        count("*").alias("degree"), F.max(col("end") == "high").alias("has_smaller")
    )
    return degrees_df.filter("has_smaller AND degree > 1").select("graph").distinct()


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``origins`` by directed edges, with its nearest ``origin`` and ``hops``.

    ``origins`` has the columns ``graph`` and ``node``. Ties go to the smallest origin. The origins
    themselves are not returned.

    The search tracks candidate paths (``ways``) to unsettled nodes. A path starts either at another unsettled
    node or at an origin, in which case its ``source`` is null. Each iteration settles the nodes whose path
    from an origin cannot be improved, and writes them once. It also bypasses every node with a single
    predecessor (pointer jumping), which halves all chains and eliminates those unreachable from an origin.
    Chains and trees, with any side branches, therefore take a logarithmic number of iterations. Only a mesh
    of nodes that all have multiple predecessors takes one iteration per hop.
    """
    nodes_df = edges.selectExpr(
        "graph", "explode(array(source, target)) AS node"
    ).distinct()
    with scratch_tables(edges.sparkSession) as materializer:
        origin_nodes = materializer(
            origins.distinct().join(nodes_df, ["graph", "node"], "left_semi")
        )
        search_edges = lookup(
            edges,
            origin_nodes.withColumnRenamed("node", "target"),
            ["graph", "target"],
            "left_anti",
        )
        paths = search_edges.selectExpr(
            "graph", "target", "source", "1L AS hops", "string(NULL) AS origin"
        )
        paths, settled_dfs = (
            materializer(
                _shortest(
                    _shortcut_settled_paths(
                        paths,
                        origin_nodes.selectExpr("*", "node AS origin", "0L AS hops"),
                    )
                )
            ),
            [],
        )
        while not settled_dfs or not paths.isEmpty():
            states = _compute_node_states(paths, materializer)
            settled_dfs.append(
                states.filter("is_settled").select(
                    "graph", "node", "direct.origin", "direct.hops"
                )
            )
            paths = materializer(
                _shortest(
                    _shortcut_settled_paths(_bypassed(paths, states), settled_dfs[-1])
                )
            )
        return materialize(reduce(DataFrame.unionByName, settled_dfs))


def _shortest(ways: DataFrame) -> DataFrame:
    shortest_path = F.min(struct("hops", "origin")).alias("best")
    grouped_df = (
        ways.filter("NOT source <=> target")
        .groupBy("graph", "target", "source")
        .agg(shortest_path)
    )
    return grouped_df.select("graph", "target", "source", "best.*")


def _shortcut_settled_paths(ways: DataFrame, settled_df: DataFrame) -> DataFrame:
    """Rewrite each path from a settled node as a path from that node's origin."""
    sources_df = settled_df.selectExpr(
        "graph", "node AS source", "origin AS start", "hops AS lead"
    )
    return lookup(ways, sources_df, ["graph", "source"]).selectExpr(
        "graph",
        "target",
        "IF(start IS NULL, source, NULL) AS source",
        "nvl(lead, 0) + hops AS hops",
        "nvl(start, origin) AS origin",
    )


def _compute_node_states(ways: DataFrame, materializer: Materializer) -> DataFrame:
    """Summarize each node's incoming paths and flag whether it ``is_settled``.

    ``direct`` is the shortest path from an origin, ``fed`` is the shortest path from a predecessor, and
    ``feeders`` is the number of predecessors. Graphs with no path from an origin are finished and are dropped.
    """
    nodes_df = materializer(
        ways.groupBy("graph", col("target").alias("node")).agg(
            expr("min(struct(hops, origin)) FILTER (WHERE source IS NULL) AS direct"),
            expr("min(struct(hops, source)) FILTER (WHERE source IS NOT NULL) AS fed"),
            count("source").alias("feeders"),
        )
    )
    min_hops_df = materializer(
        nodes_df.groupBy("graph").agg(F.min("direct.hops").alias("nearest")).dropna()
    )
    is_settled = expr("direct IS NOT NULL AND (feeders = 0 OR direct.hops = nearest)")
    return materializer(
        lookup(nodes_df, min_hops_df, ["graph"], "inner").withColumn(
            "is_settled", is_settled
        )
    )


def _bypassed(ways: DataFrame, states: DataFrame) -> DataFrame:
    """Extend each path to an unsettled node back through its source, unless that has multiple predecessors."""
    unsettled_df = states.filter("NOT is_settled").selectExpr("graph", "node AS target")
    ways = lookup(ways, unsettled_df, ["graph", "target"], "left_semi")
    ways = lookup(ways, states.withColumnRenamed("node", "source"), ["graph", "source"])

    def build_path_expr(condition: str, source: str, hops: str, origin: str) -> str:
        return f"IF({condition}, named_struct('source', {source}, 'hops', {hops}, 'origin', {origin}), NULL)"

    path_exprs = [
        build_path_expr(
            "source IS NULL OR (NOT is_settled AND feeders > 1)",
            "source",
            "hops",
            "origin",
        ),
        build_path_expr(
            "direct IS NOT NULL", "NULL", "direct.hops + hops", "direct.origin"
        ),
        build_path_expr(
            "NOT is_settled AND feeders = 1", "fed.source", "fed.hops + hops", "NULL"
        ),
    ]
    return ways.selectExpr(
        "graph", "target", f"inline(array({', '.join(path_exprs)}))"
    ).filter("hops IS NOT NULL")
