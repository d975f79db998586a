"""Connected components and shortest paths using iterative joins.

Each iteration is written to the shared scratch directory, so plans stay short and losing an executor
costs at most one iteration. Neighbours are aggregated with `min` rather than collected, so
high-degree nodes are combined map-side like any other key.
"""

from collections.abc import Iterator
from contextlib import closing
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.operators import skew
from loglantern.plans.scratch import (
    materialize,
    materialized,
    scratch_folder,
    new_scratch_path,
    write_with_metrics,
    write_and_reload,
)
from loglantern.plans.sizing import is_broadcastable

# Reuse ranks across steps: a hub takes its lowest-ranked neighbour's label in one step and, if ranks
# are unchanged, merges with its remaining neighbours in the next.
_STEPS_PER_RANKING = 4
# Once the graph shrinks to this many edges (8 MB), finish in a single task instead of iterating further.
EDGES_PER_TASK = 500_000


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node that has the lowest hash among itself and its neighbours."""

    def rank_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("name")
        )

    leader = F.min(F.least(rank_key("node"), rank_key("neighbour")))
    return (
        _symmetrize_edges(edges).groupBy("node").agg(leader["name"].alias("component"))
    )


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def _label_in_single_partition(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        columns = find_local_components(table["a"].to_numpy(), table["b"].to_numpy())
        yield pa.record_batch(
            [pa.array(column, table["a"].type) for column in columns],
            ["node", "component"],
        )

    return edges.coalesce(1).mapInArrow(
        label_components, edges.toDF("node", "component").schema
    )


def _relabel_nodes(pairs: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` of a two-column DataFrame with its `component` in `labels`, if any."""
    (other_column,) = set(pairs.columns) - {column}
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_new")
    )
    joined = skew.join_lookup(
        pairs, lookup, [column], salt_from=other_column, how="left"
    )
    return joined.withColumn(column, F.coalesce("_new", column)).select(*pairs.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node connected to another by an undirected edge `(a, b)`.

    Each component is labelled with one of its nodes. The graph is contracted around randomly ranked
    leaders until no edges remain, which takes a logarithmic number of steps even for a long chain
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with scratch_folder(edges.sparkSession, "contraction") as scratch_dir:
        remaining, contractions = edges, []
        for step in count():
            remaining, metrics = write_with_metrics(
                _simplify_edges(remaining), f"{scratch_dir}/edges-{step}"
            )
            if not metrics["rows"]:
                break
            if metrics["rows"] <= EDGES_PER_TASK:
                contractions.append(
                    write_and_reload(
                        _label_in_single_partition(remaining),
                        f"{scratch_dir}/leaders-{step}",
                    )
                )
                break
            leaders = write_and_reload(
                _elect_leaders(remaining, step // _STEPS_PER_RANKING),
                f"{scratch_dir}/leaders-{step}",
            )
            contractions.append(leaders)
            remaining = _relabel_nodes(
                _relabel_nodes(remaining, "a", leaders), "b", leaders
            )

        # Propagate the final labels from the last (smallest) contraction back to the first.
        components = (
            contractions.pop() if contractions else remaining.toDF("node", "component")
        )
        while contractions:
            components = _relabel_nodes(contractions.pop(), "component", components)
            if contractions:
                components = write_and_reload(
                    components, f"{scratch_dir}/components-{len(contractions)}"
                )
        return materialize(components, "components")


class _EdgeLookup:
    """Join materialized edges with successive breadth-first search frontiers.

    Small frontiers are broadcast. On the first large one, hubs are detected and the edges are salted,
    sorted by node and cached, so later joins do not count or shuffle them again.
    """

    def __init__(self, edges: DataFrame):
        self.edges = _symmetrize_edges(edges)
        self.hubs = self.arranged = None

    def of(self, frontier: DataFrame) -> DataFrame:
        if is_broadcastable(frontier):
            return self.edges.join(F.broadcast(frontier), "node")
        if self.arranged is None:
            self.hubs = skew.hot_keys(self.edges, ["node"], skew.HOT_KEY_ROWS)
            edges = self._salted(self.edges, "neighbour")
            partitions = int(
                edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            self.arranged = (
                edges.repartition(partitions, *self._keys())
                .sortWithinPartitions(*self._keys())
                .persist()
            )
        return self.arranged.join(self._salted(frontier), self._keys())

    def close(self) -> None:
        if self.arranged is not None:
            self.arranged.unpersist()

    def _keys(self) -> list[str]:
        return ["node"] if self.hubs is None else ["node", "_salt"]

    def _salted(self, df: DataFrame, salt_from: str | None = None) -> DataFrame:
        return (
            df if self.hubs is None else skew.salted(df, self.hubs, ["node"], salt_from)
        )


def _expand_frontier(
    outgoing_edges: DataFrame, frontier: DataFrame, prev_frontier: DataFrame
) -> DataFrame:
    visited = frontier.unionByName(prev_frontier).select(
        "node", F.lit(True).alias("visited")
    )
    return (
        outgoing_edges.select(F.col("neighbour").alias("node"), "origin")
        .unionByName(visited, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("origin").alias("origin"), F.count("visited").alias("visits"))
        .filter(F.col("visits") == 0)
        .drop("visits")
    )


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return `(node, origin, hops)` for every node reachable from an origin over undirected edges `(a, b)`.

    `origins` has one `(node, origin)` row per source node; ties resolve to the smallest origin. In this
    breadth-first search, a frontier's neighbours can only be in the previous, current or next frontier,
    so only two frontiers are checked and the cost per iteration does not grow with the visited set.
    """
    scratch_dir = new_scratch_path(edges.sparkSession, "levels")
    next_frontier = origins.select("node", "origin")
    prev_frontier = next_frontier.limit(0)
    with materialized(edges, "edges") as stored_edges, closing(
        _EdgeLookup(stored_edges)
    ) as edge_lookup:
        for hops in count():
            frontier, metrics = write_with_metrics(
                next_frontier, f"{scratch_dir}/hops={hops}"
            )
            if not metrics["rows"]:
                break
            next_frontier, prev_frontier = (
                _expand_frontier(edge_lookup.of(frontier), frontier, prev_frontier),
                frontier,
            )
    return edges.sparkSession.read.schema(
        frontier.withColumn("hops", F.lit(0)).schema
    ).parquet(scratch_dir)
