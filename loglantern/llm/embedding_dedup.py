"""Group near-duplicate embeddings by cosine similarity using a random-projection forest.

Identical vectors are deduplicated first. The remaining vectors are compared by exact cosine similarity
within shared leaves. Pairs are never shuffled: a link is counted only in the lowest-numbered leaf that
contains both vectors, and each task emits only a link count and one component edge per vector.

Oversized leaves are split into blocks, which are compared in tiles of bounded size. Large clusters of
near-duplicates skip pairwise comparison: vectors within half the threshold angle of a centroid form a
clique, in which every pair is linked by the triangle inequality.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.errors import InputError
from loglantern.llm.frames import Batches, lowest_reachable
from loglantern.llm.projection_forest import Forest, l2_normalize
from loglantern.llm.tiles import TILE_COLUMNS, count_blocks, replicate_to_tiles
from loglantern.operators.graph import find_local_components
from loglantern.operators.skew import join_lookup
from loglantern.plans.scratch import (
    materialize,
    scratch_folder,
    write_with_metrics,
    write_and_reload,
)

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_NO_CLIQUE = -1
_SAMPLES_PER_CLIQUE = 8
_TRAVERSAL_BATCH_SIZE = 2048
_ROUNDING_MARGIN = 1e-9
_MEETS = [(0, 1), (0,)]


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert same-dimension vectors to doubles, scaled by powers of two to avoid overflow or underflow when squared."""
    values = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _group_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> dict[int, pa.RecordBatch | pa.Table]:
    dims = pc.list_value_length(rows["vector"])
    return {dim: rows.filter(pc.equal(dims, dim)) for dim in dims.unique().to_pylist()}


def _clique_centres(unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the normalized centroids of the dense clusters in a sample."""
    is_neighbor = unit_vectors @ unit_vectors.T >= min_cosine
    centroids = []
    while (neighbor_counts := is_neighbor.sum(axis=1)).max() >= _SAMPLES_PER_CLIQUE:
        in_cluster = is_neighbor[neighbor_counts.argmax()].copy()
        centroids.append(unit_vectors[in_cluster].mean(axis=0))
        is_neighbor[in_cluster] = is_neighbor[:, in_cluster] = False
    return l2_normalize(np.reshape(centroids, (-1, unit_vectors.shape[1])))


@dataclass(frozen=True)
class _LeafAssigner:
    """Assigns each vector to its forest leaves and its clique, if any."""

    forest: Forest
    centres: dict[int, np.ndarray]
    radius: float

    def place(self, batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _TRAVERSAL_BATCH_SIZE):
                for group in _group_by_dimension(
                    batch.slice(start, _TRAVERSAL_BATCH_SIZE)
                ).values():
                    unit_vectors = l2_normalize(_to_scaled_matrix(group["vector"]))
                    row_indices, leaf_ids = self.forest.leaves(unit_vectors)
                    leaves = pa.ListArray.from_arrays(
                        np.searchsorted(row_indices, np.arange(len(group) + 1)),
                        leaf_ids,
                    )
                    yield group.append_column(
                        "clique", pa.array(self._cliques(unit_vectors))
                    ).append_column("leaves", leaves)

    def _cliques(self, unit_vectors: np.ndarray) -> np.ndarray:
        dim = unit_vectors.shape[1]
        if not len(self.centres.get(dim, ())):
            return np.full(len(unit_vectors), _NO_CLIQUE)
        in_clique = unit_vectors @ self.centres[dim].T >= self.radius
        return np.where(
            in_clique.any(axis=1), dim << 32 | in_clique.argmax(axis=1), _NO_CLIQUE
        )


def _share_lower_leaf(leaves: pa.Array, current_leaf: int) -> np.ndarray:
    leaf_ids = leaves.flatten().to_numpy()
    row_indices = pc.list_parent_indices(leaves).to_numpy()
    lower_leaves, column_indices = np.unique(
        leaf_ids[leaf_ids < current_leaf], return_inverse=True
    )
    membership = np.zeros((len(leaves), len(lower_leaves)), bool)
    membership[row_indices[leaf_ids < current_leaf], column_indices] = True
    membership = membership[:, membership.sum(axis=0) > 1].astype(np.float32)
    return membership @ membership.T > 0


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and lowest connected node id for each vector with links counted in this tile."""
    vectors = _to_scaled_matrix(tile["vector"])
    squared_norms = (vectors * vectors).sum(axis=1)
    adjacency = np.triu(
        vectors @ vectors.T / np.sqrt(np.outer(squared_norms, squared_norms))
        >= threshold,
        1,
    )
    cliques = tile["clique"].to_numpy()
    blocks = tile["block"].to_numpy()
    adjacency &= (cliques[:, None] != cliques) | (cliques == _NO_CLIQUE)
    if tile["low"][0] != tile["high"][0]:
        adjacency &= blocks[:, None] != blocks
    adjacency |= adjacency.T

    matched_indices = np.flatnonzero(adjacency.any(axis=1))
    matched_rows = tile.take(matched_indices)
    already_counted = _share_lower_leaf(
        matched_rows["leaves"].combine_chunks(), tile["cell"][0].as_py()
    )
    adjacency = adjacency[np.ix_(matched_indices, matched_indices)] & ~already_counted
    nodes = matched_rows["node"].to_numpy()
    sorted_nodes, component_ids = find_local_components(
        *(nodes[endpoints] for endpoints in np.nonzero(np.triu(adjacency)))
    )
    has_links = adjacency.any(axis=1)
    return (
        matched_rows.select(["node", *_DIGEST_COLUMNS])
        .filter(has_links)
        .append_column(
            "links",
            pa.array(
                adjacency[has_links] @ matched_rows["copies"].to_numpy(), pa.int64()
            ),
        )
        .append_column(
            "towards",
            pa.array(
                component_ids[np.searchsorted(sorted_nodes, nodes[has_links])],
                pa.int64(),
            ),
        )
    )


def _build_tiles(
    assigned_df: DataFrame, block_size: int, scratch_dir: str
) -> DataFrame:
    """Replicate vectors to their leaves' tiles, skipping pairs within a leaf's largest clique if it exceeds one block."""
    members_df = assigned_df.withColumn("cell", F.explode("leaves"))
    clique_sizes_df = (
        members_df.filter(F.col("clique") != _NO_CLIQUE)
        .groupBy("cell", "clique")
        .count()
    )
    hot_cliques_df = (
        clique_sizes_df.filter(F.col("count") > block_size)
        .groupBy("cell")
        .agg(F.max_by("clique", "count").alias("flood"))
    )
    members_df = join_lookup(
        members_df,
        write_and_reload(hot_cliques_df, f"{scratch_dir}/floods"),
        ["cell"],
        "digest_low",
        how="left",
    )
    in_hot_clique = F.col("clique").eqNullSafe(F.col("flood")).cast("int")
    members_df = members_df.withColumns(
        {"kind": in_hot_clique, "load": F.lit(1 / block_size)}
    ).drop("flood")
    return replicate_to_tiles(
        members_df,
        write_and_reload(count_blocks(members_df, _MEETS), f"{scratch_dir}/blocks"),
        _MEETS,
        "digest_low",
    )


def _clique_links(assigned_df: DataFrame) -> DataFrame:
    members_df = assigned_df.filter(F.col("clique") != _NO_CLIQUE)
    # Safe to broadcast: there are fewer cliques than sampled vectors.
    cliques_df = F.broadcast(
        members_df.groupBy("clique").agg(
            F.sum("copies").alias("size"), F.min("node").alias("towards")
        )
    )
    return members_df.join(cliques_df, "clique").select(
        "node", *_DIGEST_COLUMNS, F.expr("size - copies").alias("links"), "towards"
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def embedding_groups(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    leaf_size: int = 128,
    block_size: int = 512,
    sample_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicates, returning `(vec_id, n_links, component_id, kept)` for each `(vec_id, embedding)` row.

    Vectors are linked if their double-precision cosine similarity is at least `threshold`. Each connected
    component is identified by its lowest id, which is marked as kept. Tree depth targets about `leaf_size`
    vectors per leaf, and the number of trees is chosen to reach `recall` for pairs exactly at the threshold;
    recall is higher for more similar pairs. Cliques are detected in a sample of `sample_size` vectors, but
    every vector is indexed.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links. Rows with a
    null id also have no links, and are kept with a null `component_id`. Vectors of different dimensions are
    never linked. Duplicate rows count as one vector, rows with the same id share a component, and every input
    row produces an output row. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise InputError("The cosine threshold must be above 0 and at most 1.")
    is_valid = F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    vector = F.when(is_valid, F.col("embedding"))
    vectors_df = embeddings_df.select(
        F.col("vec_id").cast("long").alias("node"), vector.alias("vector")
    )
    vectors_df = vectors_df.withColumns(
        {
            name: F.xxhash64(F.lit(half), "vector")
            for half, name in enumerate(_DIGEST_COLUMNS)
        }
    )
    distinct_df = (
        vectors_df.filter("vector is not null")
        .groupBy("vector", *_DIGEST_COLUMNS)
        .agg(F.min("node").alias("node"), F.count_distinct("node").alias("copies"))
    )
    with scratch_folder(embeddings_df.sparkSession, "forest") as scratch_dir:
        distinct_df, metrics = write_with_metrics(
            distinct_df, f"{scratch_dir}/distinct"
        )
        depth = math.ceil(math.log2(max(metrics["rows"] / leaf_size, 1)))
        clique_min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
        is_sampled = (
            F.pmod("digest_high", F.lit(max(metrics["rows"] // sample_size, 1))) == 0
        )
        sample = (
            distinct_df.filter(is_sampled)
            .orderBy("digest_low")
            .limit(sample_size)
            .select("vector")
            .toArrow()
        )
        centroids = {
            dim: _clique_centres(
                l2_normalize(_to_scaled_matrix(group["vector"])), clique_min_cosine
            )
            for dim, group in _group_by_dimension(sample).items()
        }
        assigner = _LeafAssigner(
            Forest(depth, seed=seed).grown_to(recall, threshold),
            centroids,
            clique_min_cosine,
        )
        schema = f"{distinct_df.schema.toDDL()}, clique long, leaves array<long>"
        assigned_df = write_and_reload(
            distinct_df.mapInArrow(assigner.place, schema), f"{scratch_dir}/placed"
        )

        tiles_df = _build_tiles(assigned_df, block_size, scratch_dir)
        leaf_links_df = tiles_df.groupBy(*TILE_COLUMNS).applyInArrow(
            lambda tile: _compare_tile(tile, threshold),
            "node long, digest_high long, digest_low long, links long, towards long",
        )
        links_df = write_and_reload(
            leaf_links_df.union(_clique_links(assigned_df)), f"{scratch_dir}/found"
        )

        duplicate_links_df = assigned_df.filter("copies > 1").select(
            "node", *_DIGEST_COLUMNS, F.expr("copies - 1").alias("links")
        )
        link_totals = (
            links_df.drop("towards").union(duplicate_links_df).groupBy(*_DIGEST_COLUMNS)
        )
        link_totals = link_totals.agg(
            F.sum("links").alias("n_links"), F.min("node").alias("towards")
        )
        link_counts_df = join_lookup(
            vectors_df.drop("vector"),
            link_totals,
            _DIGEST_COLUMNS,
            salt_from="node",
            how="left",
        )
        link_counts_df = write_and_reload(
            link_counts_df.drop(*_DIGEST_COLUMNS), f"{scratch_dir}/counted"
        )
        edges_df = (
            links_df.select("node", "towards")
            .union(link_counts_df.select("node", "towards"))
            .toDF("a", "b")
        )
        component_id = F.coalesce("component_id", "node")
        result_df = join_lookup(
            link_counts_df,
            lowest_reachable(edges_df),
            ["node"],
            salt_from="towards",
            how="left",
        ).select(
            F.col("node").alias("vec_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            F.col("node").eqNullSafe(component_id).alias("kept"),
        )
        return materialize(result_df, "embedding-groups")
