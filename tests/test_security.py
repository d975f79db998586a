"""Tests for attack campaigns, watchlist exposure and rate thresholds. All names and addresses are synthetic."""

from datetime import datetime, timedelta

import pytest

from loglantern.security import queries
from loglantern.security.attacks import attack_campaigns
from loglantern.security.bursts import request_rate_peaks
from loglantern.security.watchlist import watchlist_exposure
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    make_df,
    make_logs_df,
    read_table_rows,
    collect_tuples,
)

NOON = datetime(2025, 3, 9, 11, 59, 30)


def _make_requests(pairs, **fields):
    return [
        {"ip_address": address, "user_name": user, **fields} for address, user in pairs
    ]


@pytest.mark.usefixtures("either_size")
def test_campaigns_are_connected_components_of_addresses_and_targeted_users(spark):
    connected_pairs = [
        ("d", "u1"),
        ("c", "u1"),
        ("c", "u2"),
        ("c", "u2"),
        ("b", "u2"),
        ("b", "u3"),
        ("Z", "u3"),
        ("Z", None),
    ]
    other_pairs = [
        ("e", None),
        ("f", None),
        ("u1", "d"),
        (None, "u1"),
        ("", ""),
        ("é", ""),
    ]
    logs_df = make_logs_df(
        spark,
        _make_requests(connected_pairs + other_pairs, label=1)
        + _make_requests([("e", "u1"), ("g", "u1")], label=0),
    )
    expected = [(address, "Z", 4, 3, 8) for address in "Zbcd"] + [
        (address, "", 2, 1, 2) for address in ("", "é")
    ]
    expected += [("e", "e", 1, 0, 1), ("f", "f", 1, 0, 1), ("u1", "u1", 1, 1, 1)]
    assert_same_rows(collect_tuples(attack_campaigns(logs_df)), expected)


@pytest.mark.usefixtures("either_size")
def test_exposure_propagates_only_through_successful_requests(spark):
    successful_pairs = [
        ("b:1", "ann"),
        ("a", "ann"),
        ("x", "ann"),
        ("x", "a"),
        ("y", "a"),
        ("b:1", "bob"),
    ]
    successful_pairs += [("z", None), ("q", "r")]
    logs_df = make_logs_df(
        spark,
        _make_requests(successful_pairs, status_code="204")
        + _make_requests([("a", "cy")], status_code="401"),
    )
    watchlist_df = make_df(
        spark,
        "ip_watchlist",
        [(address, NOON, None) for address in ("a", "a", "b:1", "idle")],
    )
    expected = [("address", address, 0, address) for address in ("a", "b:1", "idle")]
    expected += [
        ("user", "ann", 1, "a"),
        ("user", "bob", 1, "b:1"),
        ("address", "x", 2, "a"),
    ]
    expected += [("user", "a", 3, "a"), ("address", "y", 4, "a")]
    assert_same_rows(
        collect_tuples(watchlist_exposure(logs_df, watchlist_df)), expected
    )


def _build_address_user_graph(records):
    valid_records = [
        record
        for record in records
        if None not in (record["ip_address"], record["user_name"])
    ]
    return plain.build_adjacency(
        (("address", record["ip_address"]), ("user", record["user_name"]))
        for record in valid_records
    )


def test_campaigns_match_brute_force_search_on_sample_data(spark, sample_dir):
    attacks = [
        r
        for r in read_table_rows(sample_dir, "request_logs")
        if r["label"] == 1 and r["ip_address"] is not None
    ]
    graph = _build_address_user_graph(attacks)
    expected = []
    for address in {record["ip_address"] for record in attacks}:
        reachable = plain.shortest_path_lengths(graph, ("address", address))
        members = {name for node_type, name in reachable if node_type == "address"}
        record_count = sum(record["ip_address"] in members for record in attacks)
        expected.append(
            (
                address,
                min(members),
                len(members),
                len(reachable) - len(members),
                record_count,
            )
        )
    assert_same_rows(
        collect_tuples(queries.attack_campaigns(spark, sample_dir)), expected
    )


def test_exposure_matches_brute_force_search_on_sample_data(spark, sample_dir):
    successful_requests = [
        r
        for r in read_table_rows(sample_dir, "request_logs")
        if (r["status_code"] or "").startswith("2")
    ]
    graph = _build_address_user_graph(successful_requests)
    nearest = {}
    for origin in {
        row["ip_address"] for row in read_table_rows(sample_dir, "ip_watchlist")
    }:
        for node, hops in plain.shortest_path_lengths(
            graph, ("address", origin)
        ).items():
            nearest[node] = min(nearest.get(node, (hops, origin)), (hops, origin))
    expected = [(*node, *hops_and_origin) for node, hops_and_origin in nearest.items()]
    assert_same_rows(
        collect_tuples(queries.watchlist_exposure(spark, sample_dir)), expected
    )


def test_graph_queries_return_no_rows_for_empty_tables(spark, empty_dir):
    assert queries.attack_campaigns(spark, empty_dir).isEmpty()
    assert queries.watchlist_exposure(spark, empty_dir).isEmpty()


def test_scraping_flag_requires_1000_requests_in_one_minute_sliding_window(spark):
    def make_two_bursts(address, gap_seconds):
        timestamps = [NOON, NOON + timedelta(seconds=gap_seconds)]
        return [
            {"ip_address": address, "logged_at": timestamp}
            for timestamp in timestamps
            for _ in range(500)
        ]

    peaks_df = request_rate_peaks(
        make_logs_df(spark, make_two_bursts("quick", 59) + make_two_bursts("paced", 60))
    )
    expected = [
        ("quick", 1_000, 1_000, NOON + timedelta(seconds=59), True),
        ("paced", 1_000, 500, NOON, False),
    ]
    assert_same_rows(collect_tuples(peaks_df), expected)
