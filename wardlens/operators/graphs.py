"""Graph algorithms over an edge table with the columns ``src`` and ``dst``.

Both algorithms run to convergence and checkpoint their state to the shared folder between iterations. This truncates
the lineage, so a lost executor costs one iteration at most. Each iteration releases the previous checkpoint.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import null_safe_join, with_group_minimum
from wardlens.session import shuffle_partitions
from wardlens.sources.scratch import RollingTable, staged

# A node's outgoing edges are salted into slices of about this size, to spread high-degree nodes across tasks.
EDGES_PER_SLICE = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. Those smallest nodes get no row of their own.

    Uses the alternating large-star/small-star algorithm (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014). It needs few iterations even for long chains, and never increases the edge count.
    """
    state = RollingTable()
    edges = state.store(_orient_edges(edges, "src", "dst"))
    while not _is_star_forest(edges):
        edges = state.store(_small_star(state.store(_large_star(edges))))
    return edges.toDF("node", "component")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute ``weight_in``, ``weight_out`` and the weighted PageRank ``score`` of every ``node``.

    Edges must have a ``weight`` and both endpoints in ``nodes``. A dangling node (no outgoing edges) distributes
    its score evenly across all nodes. The scores sum to 1, with an L1 error of at most ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "the iteration converges only for a damping from 0 to below 1 and a positive tolerance"
        )
    with staged(edges) as edges:
        slice_count = F.ceil(F.count("*") / EDGES_PER_SLICE).alias("slices")
        outgoing = edges.groupBy("src").agg(
            F.sum("weight").alias("weight_out"), slice_count
        )
        incoming = edges.groupBy(F.col("dst").alias("node")).agg(
            F.sum("weight").alias("weight_in")
        )
        # Scores are scaled to a mean of 1 until the final normalization.
        ranks = (
            nodes.join(incoming, "node", "left")
            .join(outgoing.withColumnRenamed("src", "node"), "node", "left")
            .fillna(0, ["weight_in", "weight_out"])
            .withColumns({"score": F.lit(1.0), "previous": F.lit(0.0)})
        )
        with _partitioned_edges(
            null_safe_join(edges, outgoing, ["src"])
        ) as edges_by_src:
            return _run_power_iteration(ranks, edges_by_src, damping, tolerance)


@contextmanager
def _partitioned_edges(edges: DataFrame) -> Iterator[DataFrame]:
    """Persist the edges partitioned and sorted by ``src`` and ``slice``. Lost blocks are recomputed from storage."""
    salted = edges.select(
        "src", F.pmod(F.xxhash64("dst"), "slices").alias("slice"), "dst", "weight"
    )
    repartitioned = salted.repartition(
        shuffle_partitions(edges.sparkSession), "src", "slice"
    )
    persisted = repartitioned.sortWithinPartitions("src", "slice").persist(
        StorageLevel.DISK_ONLY
    )
    try:
        # The planner only sees the partitioning once the cache is materialized.
        persisted.count()
        yield persisted
    finally:
        persisted.unpersist()


def _run_power_iteration(
    ranks: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Update the scores until they converge.

    Both joins are sort-merge joins, since a broadcast would send all scores through the driver on every iteration.
    """
    state = RollingTable()
    while True:
        ranks = state.store(ranks)
        total, dangling_share, mean_delta = ranks.agg(
            F.sum("score"),
            F.avg(F.when(F.col("weight_out") == 0, F.col("score")).otherwise(0)),
            F.avg(F.abs(F.col("score") - F.col("previous"))),
        ).first()
        if total is None or mean_delta * damping / (1 - damping) <= tolerance:
            return ranks.select(
                "node",
                "weight_in",
                "weight_out",
                (F.col("score") / total).alias("score"),
            )
        score = 1 - damping + damping * (F.zeroifnull("received") + dangling_share)
        contributions = _received(ranks, edges).hint("merge")
        updated = ranks.withColumn("previous", F.col("score")).join(
            contributions, "node", "left"
        )
        ranks = updated.withColumn("score", score).drop("received")


def _received(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    src_scores = ranks.select(
        F.col("node").alias("src"),
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        F.try_divide("score", "weight_out").alias("per_weight"),
    )
    edges_by_dst = edges.join(src_scores.hint("merge"), ["src", "slice"]).groupBy(
        F.col("dst").alias("node")
    )
    return edges_by_dst.agg(
        F.sum(F.col("weight") * F.col("per_weight")).alias("received")
    )


def _orient_edges(edges: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Direct each edge from the larger node to the smaller, dropping self-loops and duplicates."""
    oriented = edges.select(
        F.greatest(left_col, right_col).alias("src"),
        F.least(left_col, right_col).alias("dst"),
    )
    return oriented.filter(F.col("src") != F.col("dst")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("dst", "src"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("src")
        .agg(F.count("*").alias("edges"), F.min("dst").alias("smallest"))
    )
    return node_stats.filter(
        (F.col("smallest") < F.col("src")) & (F.col("edges") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    neighbours = with_group_minimum(
        _symmetrize_edges(edges), ["src"], "dst", "smallest"
    ).filter(F.col("dst") > F.col("src"))
    return _orient_edges(
        neighbours.withColumn("smallest", F.least("smallest", "src")), "dst", "smallest"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_minimum(edges, ["src"], "dst", "smallest")
    relinked = F.when(F.col("dst") == F.col("smallest"), F.col("src")).otherwise(
        F.col("dst")
    )
    return _orient_edges(
        neighbours.withColumn("relinked", relinked), "relinked", "smallest"
    )
