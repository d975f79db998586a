"""Tests comparing the generic operators with pure Python reference implementations on small inputs."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loglantern.operators.graph import connected_components, find_nearest_origins
from loglantern.operators.ranking import with_dense_index, with_running_totals
from loglantern.operators.sampling import sample_rows, with_held_out
from loglantern.operators.sequences import with_previous
from loglantern.operators.skew import join_lookup
from loglantern.operators.sliding import with_trailing_sums
from loglantern.sources.tables import local_table
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    make_logs_df,
    with_log_ids,
    physical_plan,
    collect_tuples,
)

START = datetime(2025, 3, 9, 1, 50)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_returns_expected_rows_and_partitions_by_salt(
    spark, as_if_huge, how
):
    keys = ["hot"] * 200 + [None] * 50 + ["unlisted"] * 9 + ["a", "b", "c"]
    lookup = {"hot": 1, "a": 2, "idle": 3}
    df = local_table(spark, enumerate(keys), "id int, key string")
    joined = join_lookup(
        df,
        local_table(spark, lookup.items(), "key string, value int"),
        ["key"],
        "id",
        how,
    )
    expected = [
        (key, row_id, lookup.get(key))
        for row_id, key in enumerate(keys)
        if how == "left" or key in lookup
    ]
    assert_same_rows(collect_tuples(joined), expected)
    assert re.search(
        r"Exchange hashpartitioning\(key#\d+, _salt", physical_plan(joined)
    )


def test_running_totals_span_blocks_and_include_ties(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "b", None]), rng.randrange(-40, 40), rng.randrange(9))
        for _ in range(200)
    ]
    df = local_table(spark, rows, "key string, at int, amount bigint")
    result = with_running_totals(
        df, ["key"], F.col("at"), F.floor(F.col("at") / 7), {"total": "amount"}
    )
    expected = [
        (
            *row,
            sum(amount for key, pos, amount in rows if key == row[0] and pos <= row[1]),
        )
        for row in rows
    ]
    assert_same_rows(collect_tuples(result), expected)


def test_dense_index_is_contiguous_and_independent_of_partitioning(spark):
    first, second = (
        dict(collect_tuples(with_dense_index(spark.range(500, numPartitions=n), "id")))
        for n in (1, 7)
    )
    assert first == second
    assert sorted(first.values()) == list(range(500))


@pytest.mark.parametrize("include_own_time", [True, False])
def test_trailing_sums_respect_window_bounds(spark, include_own_time):
    rng = random.Random(2)
    window = timedelta(minutes=1)
    offsets = {
        timedelta(seconds=20 * rng.randrange(200), microseconds=rng.choice([0, 0, 1]))
        for _ in range(250)
    }
    rows = [
        (key, START + offset, rng.randrange(1, 5))
        for offset in offsets
        for key in "ab"
        if rng.random() < 0.8
    ]
    df = local_table(spark, rows, "key string, at timestamp_ntz, n bigint")

    def is_in_window(ts, end):
        return (
            end - window < ts <= end if include_own_time else end - window <= ts < end
        )

    expected = [
        (
            *row,
            sum(n for key, ts, n in rows if key == row[0] and is_in_window(ts, row[1])),
        )
        for row in rows
    ]
    assert_same_rows(
        collect_tuples(
            with_trailing_sums(
                df, ["key"], "at", window, {"total": "n"}, include_own_time
            )
        ),
        expected,
    )


@pytest.mark.parametrize("block_rows", [5, 1_000])
def test_previous_row_is_found_across_hour_and_block_boundaries(spark, block_rows):
    rng = random.Random(3)
    minutes = [0] * 40 + [rng.randrange(400) for _ in range(110)]
    rng.shuffle(minutes)
    records = [
        {"user_name": rng.choice("aab"), "logged_at": START + timedelta(minutes=m)}
        for m in minutes
    ]
    expected, last_id_by_user = [], {}
    for record in sorted(
        with_log_ids(records),
        key=lambda record: (record["logged_at"], record["log_id"]),
    ):
        expected.append((record["log_id"], last_id_by_user.get(record["user_name"])))
        last_id_by_user[record["user_name"]] = record["log_id"]
    lagged = with_previous(
        make_logs_df(spark, records), "user_name", ["log_id"], block_rows
    )
    assert_same_rows(
        collect_tuples(
            lagged.select("log_id", F.col("previous.log_id").alias("before"))
        ),
        expected,
    )


def test_sample_is_exact_size_uniform_and_independent_of_partitioning(spark):
    def sample_ids(partitions, size=200, seed=42):
        df = spark.range(20_000, numPartitions=partitions).toDF("log_id")
        return {row.log_id for row in sample_rows(df, size, 20_000, seed).collect()}

    sampled = sample_ids(1)
    assert len(sampled) == 200
    assert sampled == sample_ids(9)
    assert len(sampled & sample_ids(1, seed=43)) < 20
    assert 70 < sum(log_id >= 10_000 for log_id in sampled) < 130
    assert len(sample_ids(3, size=30_000)) == 20_000


def test_split_holds_out_a_rounded_fifth_of_every_stratum(spark):
    stratum_sizes = {"large": 3_003, None: 13, "three": 3, "two": 2, "one": 1}
    rows = list(
        enumerate(
            stratum for stratum, size in stratum_sizes.items() for _ in range(size)
        )
    )

    def collect_holdout(input_rows, seed=42):
        split = collect_tuples(
            with_held_out(
                local_table(spark, input_rows, "log_id bigint, kind string"),
                "kind",
                seed=seed,
            )
        )
        assert len(split) == len(rows)
        return {
            (log_id, stratum) for log_id, stratum, is_held_out in split if is_held_out
        }

    holdout = collect_holdout(rows)
    assert Counter(stratum for _, stratum in holdout) == {
        "large": 601,
        None: 3,
        "three": 1,
    }
    assert 240 < sum(log_id < 1_500 for log_id, _ in holdout) < 360
    assert holdout == collect_holdout(rows[::-1])
    assert holdout != collect_holdout(rows, seed=7)


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(150)] + [
        ("hub", f"spoke{n}") for n in range(100)
    ]
    edges += [
        (f"loose{rng.randrange(90)}", f"loose{rng.randrange(90, 180)}")
        for _ in range(80)
    ] * 2
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(
            local_table(spark, [*edges, ("x", "x")], "a string, b string")
        )
    ):
        nodes_by_component[component].add(node)
    adjacency = plain.build_adjacency(edges)
    expected = {
        frozenset(plain.shortest_path_lengths(adjacency, node)) for node in adjacency
    }
    assert set(map(frozenset, nodes_by_component.values())) == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_finds_nearest_origin_and_breaks_ties_by_lowest_id(spark):
    rng = random.Random(6)
    edges = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(70)]
    origins = ["n1", "n2", "n3", "alone"]
    nearest = {}
    for origin in origins:
        for node, hops in plain.shortest_path_lengths(
            plain.build_adjacency(edges), origin
        ).items():
            nearest[node] = min(nearest.get(node, (hops, origin)), (hops, origin))
    reached = find_nearest_origins(
        local_table(spark, edges, "a string, b string"),
        local_table(spark, zip(origins, origins), "node string, origin string"),
    )
    assert_same_rows(
        collect_tuples(reached),
        [(node, origin, hops) for node, (hops, origin) in nearest.items()],
    )
