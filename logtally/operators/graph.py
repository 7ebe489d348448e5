"""Connected components by alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and the number of iterations is logarithmic in component size, whereas
label propagation would take one iteration per edge of the longest chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.joins import make_lookup_joiner
from logtally.sources.scratch import materialize, release

_ID_OVERHEAD_BYTES = 16


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component.

    Root nodes have no row of their own.
    """
    src, dst = edge_list.columns
    edges = edge_list.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
    )
    edges = materialize(edges.distinct(), "edges")
    while True:
        unconverged_count, node_table_bytes = _get_convergence_stats(edges)
        if not unconverged_count:
            return edges.withColumnRenamed("neighbour", "root")
        next_edges = _small_star(_large_star(edges, node_table_bytes), node_table_bytes)
        prev_edges = edges
        edges = materialize(next_edges, "edges")
        release(prev_edges)


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _get_convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Return the count of non-root, non-leaf nodes and a byte size bound for two ids per node."""
    unconverged_count, node_count, max_id_bytes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
        .agg(
            F.count_if((F.col("least") < F.col("node")) & (F.col("degree") > 1)),
            F.count("*"),
            F.max(F.octet_length(F.col("node").cast("string"))),
        )
        .first()
    )
    return unconverged_count, 2 * node_count * (
        (max_id_bytes or 0) + _ID_OVERHEAD_BYTES
    )


def _with_min_neighbour(edges: DataFrame, node_table_bytes: int) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("least")
    )
    return make_lookup_joiner(edges, ["node"], node_table_bytes)(
        min_neighbours, "inner"
    )


def _large_star(edges: DataFrame, node_table_bytes: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrise_edges(edges), node_table_bytes)
        .filter(F.col("neighbour") > F.col("node"))
        .select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
    )


def _small_star(edges: DataFrame, node_table_bytes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    non_min_neighbour = F.when(F.col("neighbour") != F.col("least"), F.col("neighbour"))
    return (
        _with_min_neighbour(edges, node_table_bytes)
        .select(
            F.coalesce(non_min_neighbour, "node").alias("node"),
            F.col("least").alias("neighbour"),
        )
        .distinct()
    )
