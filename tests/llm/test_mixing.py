"""Tests that every prefix of a source mix stays within one block of the target weights."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglantern.errors import InputError
from loglantern.llm.fair_schedule import FairSchedule
from loglantern.llm.mixing import compute_cycle_quotas, mix_sources, tempered_weights
from tests.llm.support import documents, records


def make_corpus(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return documents(
        spark,
        [
            (doc_id, "x" * (doc_id % 7), "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )


def max_source_lag(sources, target_shares):
    slot_counts, max_lag = Counter(), 0
    for n_slots, source in enumerate(sources, 1):
        slot_counts[source] += 1
        max_lag = max(
            max_lag,
            *(
                abs(slot_counts[name] - share * n_slots)
                for name, share in target_shares.items()
            )
        )
    return max_lag


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_cycle_respects_scheduling_windows_with_lag_below_one_block(quotas):
    cycle = list(FairSchedule(quotas).serve([0] * len(quotas), range(sum(quotas))))
    assert all(release <= slot < deadline for _, _, release, deadline, slot in cycle)
    target_shares = {
        source: Fraction(quota, sum(quotas)) for source, quota in enumerate(quotas)
    }
    assert max_source_lag([assignment[0] for assignment in cycle], target_shares) < 1


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 4) | st.integers(1, 300), min_size=1, max_size=12),
    st.integers(1, 90),
)
def test_chunk_boundary_counts_from_spare_slots_match_sequential_schedule(
    quotas, chunk_size
):
    schedule, slot_counts = FairSchedule(quotas), [0] * len(quotas)
    sequential_order = [
        assignment[0]
        for assignment in schedule.serve(slot_counts, range(500 + chunk_size))
    ]
    for start in range(0, 500, chunk_size):
        chunk = range(start, start + chunk_size)
        spare_slots = schedule.spare_slots(chunk)
        slot_counts = schedule.served_after(chunk, slot_counts, spare_slots)
        assert len(spare_slots) < len(quotas)
        assert slot_counts == [
            sequential_order[: chunk.stop].count(source)
            for source in range(len(quotas))
        ]


def test_quotas_are_exact_and_include_every_source():
    assert compute_cycle_quotas([Fraction(1, 2), Fraction(1, 3), Fraction(1, 6)]) == [
        3,
        2,
        1,
    ]
    assert compute_cycle_quotas([Fraction(1, 10**9), 1 - Fraction(1, 10**9)]) == [
        1,
        10**9 - 1,
    ]


def test_mix_with_very_long_cycle_follows_weights_across_chunks(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr("loglantern.llm.fair_schedule._SHORTEST_STRETCH", 97)
    weights = {"web": 2**0.5, "books": 1 / 3, "code": 0.07, "rare": 1e-30}
    target_shares = {
        name: weight / sum(weights.values()) for name, weight in weights.items()
    }
    rows = records(
        mix_sources(
            make_corpus(spark, {"web": 400, "books": 150, "code": 30, "rare": 5}),
            weights,
            block_size=1,
        )
    )
    mix = sorted(
        (row for row in rows if row["in_mix"]), key=lambda row: row["position"]
    )
    assert len(rows) == 585 and [row["position"] for row in mix] == list(
        range(int(400 / target_shares["web"]))
    )
    assert max_source_lag([row["source"] for row in mix], target_shares) < 1
    assert {row["source"]: row["target_weight"] for row in rows} == pytest.approx(
        target_shares, rel=1e-12, abs=0
    )


def test_default_weights_downweight_only_large_sources():
    assert tempered_weights({"hot": 90, "a": 9, "b": 1, "c": 20}) == {
        "hot": 52,
        "a": 9,
        "b": 1,
        "c": 20,
    }


def test_mix_follows_weights_until_a_source_is_exhausted(spark, either_size):
    docs = make_corpus(spark, {"web": 400, "books": 60, None: 100, "spam": 9})
    rows = records(
        mix_sources(
            docs, {"web": 0.5, "books": 0.3, None: 0.2, "absent": 1}, block_size=4
        )
    )
    assert sorted(row["doc_id"] for row in rows) == list(range(569))
    mix = sorted(
        (row for row in rows if row["in_mix"]), key=lambda row: row["position"]
    )
    assert [row["position"] for row in mix] == list(range(200))
    assert Counter(row["source"] for row in mix) == {"web": 100, "books": 60, None: 40}
    target_shares = {
        "web": Fraction(1, 2),
        "books": Fraction(3, 10),
        None: Fraction(1, 5),
    }
    assert max_source_lag([row["source"] for row in mix[::4]], target_shares) < 1
    assert all(
        row["release"] <= row["slot"] < row["deadline"]
        for row in rows
        if row["source"] != "spam"
    )
    unweighted = {
        (row["slot"], row["in_mix"], row["node"])
        for row in rows
        if row["source"] == "spam"
    }
    assert unweighted == {(None, False, "extra")}


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = make_corpus(spark, {"a": 50, "b": 30})

    def collect_positions(df, seed):
        return dict(mix_sources(df, seed=seed).select("doc_id", "position").collect())

    assert (
        collect_positions(docs.repartition(5), 1)
        == collect_positions(docs.coalesce(1), 1)
        != collect_positions(docs, 2)
    )


def test_supports_block_size_in_characters(spark):
    docs = make_corpus(spark, {"a": 300, "b": 300})
    mix = mix_sources(
        docs, {"a": 3, "b": 1}, block_size=20, size=F.length("text")
    ).filter("in_mix")
    chars_by_source = dict(
        mix.groupBy("source")
        .agg(F.sum(F.greatest(F.length("text"), F.lit(1))))
        .collect()
    )
    assert abs(chars_by_source["b"] - sum(chars_by_source.values()) / 4) < 20 + 6


def test_edge_case_rows_get_unique_positions(spark):
    rows = [(1, "same", None, "a")] * 3 + [
        (None, None, None, None),
        (None, "", None, "a"),
        (1, "x" * 10**6, None, "b"),
    ]
    assert (
        len(
            {
                row["position"]
                for row in records(mix_sources(documents(spark, rows), block_size=2))
            }
            - {None}
        )
        == 6
    )
    assert mix_sources(documents(spark, [])).count() == 0
    with pytest.raises(InputError):
        mix_sources(documents(spark, rows), {"a": -1})
