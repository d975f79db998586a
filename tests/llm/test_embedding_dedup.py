"""Tests that the projection forest finds the same similar pairs as brute force and counts each pair once."""

import math

import numpy as np
import pyarrow as pa

from loglantern.llm.embedding_dedup import embedding_groups
from loglantern.llm.projection_forest import Forest, l2_normalize
from tests.llm.support import connected_components, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples


def embeddings(spark, rows, element_type=pa.float64()):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(with_conflicting_columns(table))


def brute_force(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    groups = connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, group_id, vec_id == group_id)
        for vec_id, group_id in groups.items()
    ]


def rotate_vectors(unit_vectors, cosine, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_spill_is_bounded_and_every_vector_is_assigned_to_every_tree():
    unit_vectors = l2_normalize(np.random.default_rng(0).normal(size=(300, 32)))
    row_indices, leaf_ids = Forest(depth=20, trees=3).leaves(unit_vectors)
    assert 3 <= np.bincount(row_indices).min() < np.bincount(row_indices).max() <= 3 * 4
    assert len(set(zip(row_indices, leaf_ids))) == len(row_indices)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(2000, 64)))
    vectors = np.concatenate(
        [
            base_vectors,
            rotate_vectors(base_vectors[:1500], 0.9001, rng),
            rotate_vectors(base_vectors[1500:], 0.8999, rng),
        ]
    )
    match_counts = np.array(
        [
            row[1]
            for row in sorted(
                collect_tuples(embedding_groups(embeddings(spark, enumerate(vectors))))
            )
        ]
    )
    assert (
        match_counts[:1500].mean() > 0.97
        and match_counts.max() == 1
        and not match_counts[1500:2000].any()
    )


def test_matches_brute_force_on_dense_clusters_and_oversized_leaves(spark, either_size):
    rng = np.random.default_rng(2)
    centroid, unrelated_vector = l2_normalize(rng.normal(size=(2, 1, 24)))
    core_vectors = rotate_vectors(centroid.repeat(150, axis=0), 0.999, rng)
    border_vectors = rotate_vectors(centroid.repeat(40, axis=0), 0.97, rng)
    duplicates = [
        unrelated_vector.repeat(30, axis=0),
        border_vectors[:5],
        7 * unrelated_vector,
    ]
    vectors = np.concatenate(
        [rng.normal(size=(60, 24)), core_vectors, border_vectors, *duplicates]
    )
    result = embedding_groups(
        embeddings(spark, enumerate(vectors)), recall=1, leaf_size=64, block_size=32
    )
    assert sorted(collect_tuples(result)) == brute_force(vectors)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [0, 0]),
        (4, [0, 0]),
        (5, [1, None]),
        (6, [math.nan, 1]),
        (7, [math.inf, 1]),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (8, [1, 1]),
        (8, [1, 1]),
        (9, [3e38, 3e38]),
        (None, [1, 1]),
        (10, [-1, -1]),
    ]
    rows += [(11, [3, 1, 0]), (12, [3, 0, 1])]
    expected_matches = [
        (8, 1, 8, True),
        (8, 1, 8, True),
        (9, 1, 8, False),
        (11, 1, 11, True),
        (12, 1, 11, False),
    ]
    result = embedding_groups(embeddings(spark, rows, pa.float32()))
    assert_same_rows(
        collect_tuples(result),
        [
            *expected_singletons,
            *expected_matches,
            (None, 0, None, True),
            (10, 0, 10, True),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(embeddings(spark, [])).count() == 0
