"""Connected components by local contraction (after Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration finds a node's lowest-hash neighbour, then that neighbour's, and labels the node with
the lower of the two. Nodes with the same label are merged. A star collapses at once and a path
shrinks to about a third, so the iteration count is logarithmic in the largest component's size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from casedesk.operators.lookups import join_skewed
from casedesk.sources.scratch import materialize


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` label for each `node`, given undirected edges between `a` and `b`.

    The label is one of the component's nodes; an isolated node is its own component.
    """
    leader_maps: list[DataFrame] = []
    graph = materialize(_normalize_edges(edges), "links")
    while not graph.isEmpty():
        leaders = materialize(_select_leaders(graph, seed=len(leader_maps)), "leaders")
        leader_maps.append(leaders)
        graph = materialize(_contract_graph(graph, leaders), "links")

    labelled = nodes.withColumn("component", col("node"))
    if not leader_maps:
        return labelled
    # Work back from the smallest graph so each iteration's nodes are processed only once.
    final_labels = leader_maps[-1]
    for leaders in reversed(leader_maps[:-1]):
        final_labels = _relabel_nodes(leaders, "leader", final_labels, source=leaders)
    return _relabel_nodes(labelled, "component", final_labels, source=leader_maps[0])


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _select_leaders(graph: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(node: str) -> Column:
        return struct(xxhash64(node, lit(seed)), col(node).alias("name"))

    adjacency = graph.union(graph.select("b", "a")).toDF("node", "neighbour")
    min_neighbours = adjacency.groupBy("node").agg(
        F.min(hash_sort_key("neighbour"))["name"].alias("leader")
    )
    one_hop = min_neighbours.withColumn("beyond", col("leader"))
    two_hops = _relabel_nodes(one_hop, "beyond", min_neighbours, source=graph)
    min_candidate = least(hash_sort_key("leader"), hash_sort_key("beyond"))
    return two_hops.select("node", min_candidate["name"].alias("leader"))


def _contract_graph(graph: DataFrame, leaders: DataFrame) -> DataFrame:
    # Relabelling one endpoint can make a hub's edges identical; the hash lets salting spread them.
    edges = graph.withColumn("link", xxhash64("a", "b"))
    for endpoint in ("a", "b"):
        edges = _relabel_nodes(edges, endpoint, leaders, source=leaders, census=graph)
    return _normalize_edges(edges)


def _relabel_nodes(
    df: DataFrame,
    column: str,
    leaders: DataFrame,
    source: DataFrame,
    census: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_leader"))
    joined = join_skewed(
        df, lookup, column, "left", source=source, spread_by=df.columns, census=census
    )
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
