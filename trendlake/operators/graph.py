"""Algorithms on undirected graphs, represented as edge lists with the endpoint columns ``a`` and ``b``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from trendlake.operators.joins import join_splitting_hot_keys
from trendlake.sources.scratch import cached, cut_lineage, materialize

# Node states are broadcast if their total size across all iterations stays under this threshold.
# Otherwise they are joined to the edges with a shuffle join.
BROADCAST_BYTES = 64 << 20
# In the shuffle join, a high-degree node is split into shards of about this many edges.
EDGES_PER_SHARD = 100_000
_STATE_ROW_BYTES = 64
_ITERATIONS_PER_CHECKPOINT = 5

Step = Callable[[DataFrame], DataFrame]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has an edge to another node to a ``component``, identified by one of its members.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to the node with the
    smallest hash among itself and its neighbours. With a new hash in each iteration the graph shrinks by a
    constant factor on average, so even a long chain takes a logarithmic number of iterations.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        seed = lit(len(mappings))
        min_endpoint = least(
            *(
                struct(xxhash64(seed, side), col(side).alias("to"))
                for side in ("a", "b")
            )
        )
        mapping = materialize(
            edges.select(
                explode(array("a", "b")).alias("node"), min_endpoint.alias("closest")
            )
            .groupBy("node")
            .agg(F.min("closest")["to"].alias("component"))
        )
        mappings.append(mapping)
        for side in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(side, "moved"), side)
                .withColumn(side, col("moved"))
                .drop("moved")
            )
        edges = _deduplicate_edges(edges)

    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.where(col("a") != col("b"))
    return cut_lineage(
        non_loops.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank from uniform initial scores.

    Returns ``node``, ``degree``, ``strength`` and ``score``. Iterations use numeric node IDs and weights already
    normalised by the source node's strength, so neither names nor strengths are resent in every iteration.
    """
    directed_edges = materialize(_symmetrize_edges(edges))
    degree = F.count("*").alias("degree")
    node_stats = directed_edges.groupBy("node").agg(
        degree, F.sum("weight").alias("strength")
    )
    nodes = materialize(node_stats.withColumn("number", monotonically_increasing_id()))
    uniform_score = 1.0 / max(nodes.count(), 1)

    src = join_splitting_hot_keys(
        directed_edges, nodes, ["node"], "degree", ["neighbour"]
    )
    src = src.select("number", "neighbour", col("weight") / col("strength")).toDF(
        "sender", "node", "weight"
    )
    src_dst = join_splitting_hot_keys(src, nodes, ["node"], "degree", ["sender"])
    indexed = materialize(
        src_dst.select("sender", "number", "weight").toDF(*directed_edges.columns)
    )

    incoming_score = F.sum(col("score") * col("weight"))
    score = ((1.0 - damping) * uniform_score + damping * incoming_score).alias("score")

    def aggregate(messages: DataFrame) -> DataFrame:
        return messages.groupBy(col("neighbour").alias("node")).agg(degree, score)

    initial = nodes.select(
        col("number").alias("node"), "degree", lit(uniform_score).alias("score")
    )
    scores = _pass_messages(indexed, initial, aggregate, iterations).select(
        col("node").alias("number"), "score"
    )
    return nodes.join(scores, "number").drop("number")


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Detect communities by synchronous weighted label propagation, returning ``node`` and ``label``.

    Ties go to the smallest label. Each node also votes for its own label through a self-loop with its maximum
    edge weight. Without that, two adjacent nodes would swap labels forever.
    """
    directed = cut_lineage(_symmetrize_edges(edges))
    self_loops = (
        directed.groupBy("node")
        .agg(F.max("weight").alias("weight"))
        .withColumn("neighbour", col("node"))
    )
    all_edges = materialize(directed.unionByName(self_loops))
    nodes = cut_lineage(all_edges.groupBy("node").agg(F.count("*").alias("degree")))

    def aggregate(messages: DataFrame) -> DataFrame:
        votes = messages.groupBy(col("neighbour").alias("node"), "label").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("votes")
        )
        top_label = F.min(struct(-col("votes"), "label"))["label"]
        return votes.groupBy("node").agg(
            F.sum("degree").alias("degree"), top_label.alias("label")
        )

    return _pass_messages(
        all_edges, nodes.withColumn("label", col("node")), aggregate, iterations
    ).drop("degree")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(inline(array(*directions)), "weight")


def _pass_messages(
    edges: DataFrame, state: DataFrame, aggregate: Step, iterations: int
) -> DataFrame:
    """Iteratively join node states (including ``degree``) to outgoing edges and ``aggregate`` the next state."""
    can_broadcast = _fits_broadcast(state, iterations)
    partitioned, send_messages = (
        _route_by_broadcast(edges) if can_broadcast else _route_by_shuffle(edges, state)
    )
    with cached(partitioned):
        # The planner only knows a cached table's partitioning once the cache is materialized.
        partitioned.count()
        for iteration in range(1, iterations + 1):
            state = aggregate(send_messages(state))
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                state = cut_lineage(state)
    return state


def _route_by_broadcast(edges: DataFrame) -> tuple[DataFrame, Step]:
    """Partition edges by destination so that no iteration shuffles. In-degree is bounded by the node count."""
    partitioned = edges.repartition(max(edges.rdd.getNumPartitions(), 1), "neighbour")
    return partitioned, lambda state: partitioned.join(broadcast(state), "node")


def _route_by_shuffle(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, Step]:
    """Partition edges by source, salting high-degree nodes and replicating their state to every shard.

    The merge hint stops Spark from auto-broadcasting each iteration's state, which is small on its own.
    """
    num_shards = ceil(col("degree") / EDGES_PER_SHARD)
    with_degree = join_splitting_hot_keys(
        edges, nodes, ["node"], "degree", ["neighbour"]
    )
    salted = with_degree.select(
        *edges.columns, pmod(xxhash64("neighbour"), num_shards).alias("shard")
    )
    by_src = salted.repartition("node", "shard").sortWithinPartitions("node", "shard")
    shard_ids = explode(sequence(lit(0), num_shards - 1))
    return by_src, lambda state: by_src.join(
        state.withColumn("shard", shard_ids).hint("merge"), ["node", "shard"]
    )


def _fits_broadcast(nodes: DataFrame, iterations: int) -> bool:
    """Check that all states fit the broadcast limit, assuming at most two node names and a few numbers per node."""
    count, max_name_bytes = nodes.agg(
        F.count("*"), F.max(octet_length(col("node").cast("string")))
    ).first()
    return (
        iterations * count * (2 * (max_name_bytes or 0) + _STATE_ROW_BYTES)
        <= BROADCAST_BYTES
    )
