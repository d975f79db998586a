"""Near-duplicate detection with HyperMinHash LSH, verified against full shingle sets.

1. Texts with identical shingle sets are linked to their lowest id, which represents them in later steps.
2. Sketches are bucketed by LSH band. All pairs in a small bucket become candidates. Members of oversized
   buckets are compared with at most two bucket leaders (lowest ids), so large clusters cost linear work.
3. Candidates whose estimated similarity is clearly too low are pruned before any text is fetched. The rest
   are verified exactly, and the connected components of the resulting edges form the groups.
4. An oversized bucket that still spans several components is resolved exactly by prefix filtering (Xiao et al.,
   2008) and tiled comparison of the remaining texts, without a table of pairs. Bucket skew thus loses no edges.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.errors import InputError
from loglantern.llm import hyperminhash
from loglantern.llm.frames import (
    Batches,
    filter_most_frequent,
    lowest_reachable,
    unpack_row,
    sanitized_text,
)
from loglantern.llm.tiles import TILE_COLUMNS, count_blocks, replicate_to_tiles
from loglantern.llm.words import (
    slice_batches,
    offsets_to_segment_ids,
    lengths_to_positions,
)
from loglantern.operators.graph import find_local_components
from loglantern.operators.ranking import top_k_per_group
from loglantern.operators.skew import join_lookup
from loglantern.plans.scratch import (
    materialize,
    scratch_folder,
    new_scratch_path,
    write_with_metrics,
    write_and_reload,
)
from loglantern.plans.sizing import (
    broadcast_if_small,
    is_broadcastable,
    ensure_parallelism,
)

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
# A candidate is pruned if its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 5

_ORDERED_SHINGLES = 1 << 18
_TEXTS_PER_BLOCK = 512
_SHINGLES_PER_BLOCK = 250_000
# Member kinds: `early` (0) or not (1) outside the cell's largest component, `early` (2) or not (3) inside it.
# A new edge needs an `early` endpoint (see `_assign_cells`) and an endpoint outside that component.
_COMPARABLE_KINDS = [(0, 1, 2, 3), (0, 2), (0, 1), (0,)]

Store = Callable[[DataFrame], DataFrame]


def _decode_registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(
        -1, hyperminhash.NUM_BUCKETS
    )


@dataclass(frozen=True)
class _Similarity:
    """Executor-side similarity operations on Arrow batches of texts, sketches and candidate pairs."""

    threshold: Fraction
    shingle_words: int
    band_width: int

    def sketch(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            shingle_sets = hyperminhash.build_shingle_sets(
                batch["text"], self.shingle_words
            )
            registers = pa.array(
                [row.tobytes() for row in hyperminhash.compute_sketches(shingle_sets)],
                pa.binary(),
            )
            columns = [
                batch["node"],
                shingle_sets.sizes(),
                shingle_sets.digest(0),
                shingle_sets.digest(1),
                registers,
            ]
            yield pa.record_batch(columns, ["node", "size", *_DIGEST_COLUMNS, "sketch"])

    def band(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches, "sketch"):
            band_keys = hyperminhash.compute_band_keys(
                _decode_registers(batch["sketch"]), self.band_width
            )
            yield pa.record_batch(
                {
                    "bucket": band_keys.ravel(),
                    "node": batch["node"].to_numpy().repeat(band_keys.shape[1]),
                }
            )

    def estimate(self, batches: Batches) -> Batches:
        threshold = float(self.threshold)
        for batch in slice_batches(batches, "sketch_a"):
            sizes = batch["size_a"].to_numpy(), batch["size_b"].to_numpy()
            registers = _decode_registers(batch["sketch_a"]), _decode_registers(
                batch["sketch_b"]
            )
            estimate, num_buckets = hyperminhash.estimate_jaccard(*registers, *sizes)
            error_margin = (
                _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / num_buckets)
                + 1 / num_buckets
            )
            is_candidate = (estimate + error_margin >= threshold) & self.reaches(
                np.minimum(*sizes), *sizes
            )
            yield batch.select(["a", "b"]).filter(is_candidate)

    def confirm(self, batches: Batches) -> Batches:
        for batch in slice_batches(slice_batches(batches, "text_a"), "text_b"):
            left, right = (
                hyperminhash.build_shingle_sets(
                    batch[f"text_{side}"], self.shingle_words
                )
                for side in "ab"
            )
            pairs = zip(left.each(), right.each())
            overlap = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
            )
            yield batch.select(["a", "b"]).filter(
                (overlap > 0) & self.reaches(overlap, left.sizes(), right.sizes())
            )

    def count_shingles(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            hashes = hyperminhash.build_shingle_sets(
                batch["text"], self.shingle_words
            ).hashes.view(np.int64)
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["shingle", "count"]
            )

    def list_prefixes(self, batches: Batches, frequent_shingles: pa.Array) -> Batches:
        for batch in slice_batches(batches):
            shingle_sets = hyperminhash.build_shingle_sets(
                batch["text"], self.shingle_words
            )
            shingles = shingle_sets.hashes.view(np.int64)
            row_indices = offsets_to_segment_ids(shingle_sets.offsets)
            shingles = shingles[
                np.lexsort(
                    (
                        pc.index_in(shingles, frequent_shingles)
                        .fill_null(-1)
                        .to_numpy(),
                        row_indices,
                    )
                )
            ]
            size = shingle_sets.sizes()[row_indices]
            suffix_length = size - lengths_to_positions(shingle_sets.sizes())
            columns = [
                shingles,
                batch["node"].to_numpy()[row_indices],
                size,
                self.reaches(suffix_length, size, size),
            ]
            yield pa.record_batch(columns, ["shingle", "node", "size", "early"]).filter(
                self.reaches(suffix_length, size, suffix_length)
            )

    def connect(self, tile: pa.Table) -> pa.Table:
        shingle_sets = hyperminhash.build_shingle_sets(
            tile["text"].combine_chunks(), self.shingle_words
        )
        adjacency = self.reaches(
            shingle_sets.overlaps(), shingle_sets.sizes()[:, None], shingle_sets.sizes()
        ) & (shingle_sets.sizes() > 0)
        nodes, component_ids = find_local_components(
            *(
                tile["node"].to_numpy()[indices]
                for indices in np.nonzero(np.triu(adjacency, 1))
            )
        )
        return pa.table({"a": component_ids, "b": nodes})

    def reaches(self, overlap, left_size, right_size):
        """Check whether Jaccard similarity meets the threshold, using exact arithmetic on arrays or columns."""
        return (
            overlap * self.threshold.denominator
            >= (left_size + right_size - overlap) * self.threshold.numerator
        )


def _filter_pairs(
    pairs: DataFrame,
    features: DataFrame,
    filter_fn: Callable[[Batches], Batches],
    checkpoint: Store,
) -> DataFrame:
    """Filter pairs on the `features` of both nodes and checkpoint the result. Only paired nodes' features are moved."""
    paired_nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    paired_features = checkpoint(
        features.join(broadcast_if_small(paired_nodes), "node", "left_semi").distinct()
    )
    enriched = (
        pairs.repartition(pairs.sparkSession.sparkContext.defaultParallelism)
        if is_broadcastable(paired_features)
        else pairs
    )
    for side, other_side in ("ba", "ab"):
        lookup = paired_features.toDF(
            side, *[f"{name}_{side}" for name in paired_features.columns[1:]]
        )
        enriched = join_lookup(
            enriched, lookup, [side], salt_from=other_side, counted=pairs
        )
    return checkpoint(enriched.mapInArrow(filter_fn, "a long, b long"))


def _find_bucket_members(bands: DataFrame, checkpoint: Store) -> DataFrame:
    """Return `(bucket, node, members, leader)` for LSH buckets with more than one member."""
    buckets = bands.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("node").alias("leader")
    )
    return checkpoint(
        join_lookup(
            bands,
            checkpoint(buckets.filter("members > 1")),
            ["bucket"],
            salt_from="node",
        )
    )


def _generate_lsh_candidates(members: DataFrame, crowd: int) -> DataFrame:
    non_leaders = members.filter("node != leader")
    leaders = F.array(F.min("leader"), F.max_by("leader", "members")).alias("leaders")
    leaders_by_node = (
        non_leaders.filter(F.col("members") > crowd).groupBy("node").agg(leaders)
    )
    leader_pairs = leaders_by_node.select(
        F.explode("leaders").alias("a"), F.col("node").alias("b")
    )
    small_buckets = (
        members.filter(F.col("members") <= crowd)
        .groupBy("bucket")
        .agg(F.collect_set("node").alias("nodes"))
    )
    small_bucket_pairs = small_buckets.select(
        F.explode("nodes").alias("a"), "nodes"
    ).select("a", F.explode("nodes").alias("b"))
    return leader_pairs.union(small_bucket_pairs.filter("a < b")).distinct()


def _with_component_id(
    df: DataFrame, components: DataFrame, salt_from: str
) -> DataFrame:
    joined = join_lookup(df, components, ["node"], salt_from, how="left")
    return joined.withColumn("component_id", F.coalesce("component_id", "node"))


def _has_multiple_components() -> Column:
    return F.min("component_id") != F.max("component_id")


def _find_unresolved_nodes(
    members: DataFrame, components: DataFrame, checkpoint: Store
) -> DataFrame:
    """Given the members of oversized buckets, return the nodes whose bucket spans multiple components."""
    buckets = (
        _with_component_id(members, components, "bucket")
        .groupBy("bucket")
        .agg(_has_multiple_components().alias("open"))
        .filter("open")
    )
    return checkpoint(
        join_lookup(members, checkpoint(buckets), ["bucket"], salt_from="node")
        .select("node")
        .distinct()
    )


def _assign_cells(
    texts: DataFrame, components: DataFrame, similarity: _Similarity, checkpoint: Store
) -> DataFrame:
    """Return `(cell, node, size, component_id, early)` so that similar nodes in different components share a cell.

    Shingles are ordered by ascending frequency. At the first shingle two similar sets share, both suffixes are
    long enough to contain their overlap, and the smaller set is `early`: its suffix is long enough to match a
    set of equal size. Widely repeated boilerplate therefore creates no cell. Shingles with the same minimum
    node id share a cell.
    """
    counts = texts.mapInArrow(similarity.count_shingles, "shingle long, count long")
    counts = checkpoint(
        counts.groupBy("shingle").agg(F.sum("count").alias("count")).filter("count > 1")
    )
    # Any consistent order gives exact results, so tasks get only the most frequent shingles and sort the rest first, by hash.
    frequent_shingles = (
        filter_most_frequent(counts, texts.count(), _ORDERED_SHINGLES)
        .sort_by("count")["shingle"]
        .combine_chunks()
    )
    prefixes = texts.mapInArrow(
        lambda batches: similarity.list_prefixes(batches, frequent_shingles),
        "shingle long, node long, size long, early boolean",
    )
    prefixes = checkpoint(_with_component_id(prefixes, components, "shingle"))
    needs_comparison = (_has_multiple_components() & F.bool_or("early")).alias(
        "contested"
    )
    cells = (
        prefixes.groupBy("shingle")
        .agg(F.min("node").alias("cell"), needs_comparison)
        .filter("contested")
    )
    members = join_lookup(prefixes, checkpoint(cells), ["shingle"], salt_from="node")
    members = members.groupBy("cell", "node", "component_id")
    return checkpoint(
        members.agg(F.max("size").alias("size"), F.bool_or("early").alias("early"))
    )


def _find_edges_within_cells(
    cells: DataFrame, texts: DataFrame, similarity: _Similarity, checkpoint: Store
) -> DataFrame:
    """Return edges that connect each cell's components as the full edge set would, at most one per tile member."""
    largest_components = cells.groupBy("cell", "component_id").count().groupBy("cell")
    largest_components = checkpoint(
        largest_components.agg(F.max_by("component_id", "count").alias("largest"))
    )
    members = join_lookup(cells, largest_components, ["cell"], salt_from="node").select(
        "cell",
        "node",
        (
            2 * (F.col("component_id") == F.col("largest")).cast("int")
            + (~F.col("early")).cast("int")
        ).alias("kind"),
        F.greatest(
            F.lit(1 / _TEXTS_PER_BLOCK), F.col("size") / _SHINGLES_PER_BLOCK
        ).alias("load"),
    )
    tiles = replicate_to_tiles(
        members,
        checkpoint(count_blocks(members, _COMPARABLE_KINDS)),
        _COMPARABLE_KINDS,
        "node",
    )
    tiles = join_lookup(tiles, texts, ["node"], salt_from="cell", counted=cells)
    return checkpoint(
        tiles.groupBy(*TILE_COLUMNS)
        .applyInArrow(lambda tile: similarity.connect(tile), "a long, b long")
        .distinct()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-4,
    crowd: int = 8,
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` for every row. A group's lowest id identifies it and is kept.

    Documents are linked if the Jaccard similarity of their word shingles is at least `threshold`. Texts are
    split on ASCII whitespace and A-Z is lowercased. `miss_rate` is the approximate LSH false negative rate for
    a pair exactly at the threshold; more similar pairs are missed far less often. Buckets with more than
    `crowd` members are treated as oversized.

    Null texts and texts with no words are never linked. Rows with a null id are never linked either; they are
    kept and have a null group. Rows with the same id share a group and are all returned. Texts are never
    truncated, and other columns are ignored. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise InputError("The similarity threshold must be above 0 and at most 1.")
    band_width = hyperminhash.registers_per_band(threshold, miss_rate)
    similarity = _Similarity(
        Fraction(threshold).limit_denominator(1_000_000), shingle_words, band_width
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), sanitized_text())

    with scratch_folder(docs.sparkSession, "near-duplicates") as folder:

        def checkpoint(df: DataFrame) -> DataFrame:
            return write_and_reload(df, f"{folder}/{uuid4().hex}")

        def verify_candidates(candidates: DataFrame) -> DataFrame:
            pairs = checkpoint(candidates)
            for features, filter_fn in (
                (valid_sketches.drop(*_DIGEST_COLUMNS), similarity.estimate),
                (texts, similarity.confirm),
            ):
                pairs = (
                    pairs
                    if pairs.isEmpty()
                    else _filter_pairs(pairs, features, filter_fn, checkpoint)
                )
            return pairs

        schema = (
            "node long, size long, digest_high long, digest_low long, sketch binary"
        )
        sketches = checkpoint(
            ensure_parallelism(texts).mapInArrow(similarity.sketch, schema)
        )
        valid_sketches = sketches.filter("node is not null and size > 0")
        digest_counts = valid_sketches.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("node").alias("original"), F.count("*").alias("copies")
        )
        with_original = join_lookup(
            valid_sketches,
            checkpoint(digest_counts.filter("copies > 1")),
            _DIGEST_COLUMNS,
            salt_from="node",
            how="left",
        )
        duplicate_edges = with_original.filter("node != original").select(
            F.col("original").alias("a"), F.col("node").alias("b")
        )
        representatives = with_original.filter(
            "node = coalesce(original, node)"
        ).select("node", "sketch")

        members = _find_bucket_members(
            representatives.mapInArrow(similarity.band, "bucket long, node long"),
            checkpoint,
        )
        components = lowest_reachable(
            duplicate_edges.union(
                verify_candidates(_generate_lsh_candidates(members, crowd))
            )
        )

        unresolved_nodes = _find_unresolved_nodes(
            members.filter(F.col("members") > crowd), components, checkpoint
        )
        if not unresolved_nodes.isEmpty():
            unresolved_texts = checkpoint(
                texts.join(
                    broadcast_if_small(unresolved_nodes), "node", "left_semi"
                ).distinct()
            )
            new_edges = _find_edges_within_cells(
                _assign_cells(unresolved_texts, components, similarity, checkpoint),
                unresolved_texts,
                similarity,
                checkpoint,
            )
            components = (
                components
                if new_edges.isEmpty()
                else lowest_reachable(new_edges.union(components))
            )

        result = _with_component_id(
            sketches.select("node", "size", "digest_low"), components, "digest_low"
        ).select(
            F.col("node").alias("doc_id"),
            F.col("size").alias("n_shingles"),
            "component_id",
            F.col("node").eqNullSafe(F.col("component_id")).alias("kept"),
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the lowest-id row, with all its columns, from each group found by `find_near_duplicate_groups`.

    If several rows share that id, the one with the longest text is kept. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, threshold, shingle_words).filter(
        "doc_id is not null"
    )
    keep_flags = (
        groups.groupBy("doc_id", "kept")
        .count()
        .filter("not kept or count > 1")
        .drop("count")
    )
    keep_flags, metrics = write_with_metrics(
        keep_flags,
        new_scratch_path(docs.sparkSession, "verdicts"),
        repeated=F.count_if("kept"),
    )
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key")
    )
    rows = join_lookup(rows, keep_flags, ["doc_id"], salt_from="text_key", how="left")
    retained_docs = unpack_row(rows.filter("kept is null"))
    if not metrics["repeated"]:
        return retained_docs
    longest_first = [F.length("row.text").desc(), F.col("text_key"), F.to_json("row")]
    return retained_docs.union(
        unpack_row(top_k_per_group(rows.filter("kept"), ["doc_id"], longest_first, 1))
    )
