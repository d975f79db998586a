"""Test IP address clustering and anomaly scoring against reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from loglantern.features.text import TextSettings
from loglantern.schema import ATTACK_FIELDS
from loglantern.unsupervised import queries
from loglantern.unsupervised.anomalies import anomaly_scores, compute_term_rarities
from loglantern.unsupervised.clusters import cluster_addresses
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    make_logs_df,
    read_table_rows,
    collect_tuples,
)


def _squared_distances(points, centroids):
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def _centroids(points, cluster_ids):
    return [
        points[cluster_ids == cluster_id].mean(axis=0)
        for cluster_id in np.unique(cluster_ids)
    ]


def _reference_kmeans_cost(points, rng):
    centroids = [rng.choice(points)]
    while len(centroids) < 6:
        min_sq_distances = _squared_distances(points, centroids).min(axis=1)
        centroids.append(
            rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
        )
    for _ in range(100):
        centroids = _centroids(
            points, _squared_distances(points, centroids).argmin(axis=1)
        )
    return _squared_distances(points, centroids).min(axis=1).sum()


def test_clusters_converge_with_cost_close_to_reference_kmeans(spark, sample_dir):
    records_by_address = defaultdict(list)
    for record in read_table_rows(sample_dir, "request_logs"):
        records_by_address[record["ip_address"]].append(record)
    expected = [
        (
            address,
            len(records),
            *[
                len({record[field] for record in records} - {None})
                for field in ("user_name", "endpoint")
            ],
            sum(
                (record["status_code"] or "").startswith(("4", "5"))
                for record in records
            )
            / len(records),
        )
        for address, records in records_by_address.items()
        if address is not None
    ]
    result = collect_tuples(queries.address_behaviour_clusters(spark, sample_dir))
    assert_same_rows([row[:5] for row in result], expected)

    points = np.array([[*np.log1p(row[1:4]), row[4]] for row in result])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster_ids = np.array([row[5] for row in result])
    assert set(cluster_ids) == set(range(6))
    sq_distances = _squared_distances(points, _centroids(points, cluster_ids))
    assert (sq_distances.argmin(axis=1) == cluster_ids).mean() >= 0.99
    rng = np.random.default_rng(0)
    best_reference_cost = min(_reference_kmeans_cost(points, rng) for _ in range(10))
    assert (
        sq_distances[np.arange(len(points)), cluster_ids].sum()
        <= 1.1 * best_reference_cost
    )


@pytest.mark.parametrize(
    ("addresses", "groups"), [("", 0), ("abc", 1), ("abccddeee", 3)]
)
def test_fewer_than_k_distinct_points_get_one_cluster_each(spark, addresses, groups):
    result = collect_tuples(
        cluster_addresses(
            make_logs_df(spark, [{"ip_address": address} for address in addresses])
        )
    )
    assert len(result) == len(set(addresses))
    assert (
        len({row[-1] for row in result})
        == len({(row[1], row[-1]) for row in result})
        == groups
    )


def test_anomaly_scores_match_reference_and_rank_attacks_highly(spark, sample_dir):
    records, term_counts = plain.load_logs_and_term_counts(sample_dir, ATTACK_FIELDS)
    visits = [
        (record["ip_address"], str(record["logged_at"])[:13]) for record in records
    ]
    visit_sizes = Counter(visits)
    weighted_doc_freqs = Counter()
    for visit, record_terms in zip(visits, term_counts):
        weighted_doc_freqs.update(dict.fromkeys(record_terms, 1 / visit_sizes[visit]))
    idf = {
        term: np.log(len(visit_sizes) / weighted_doc_freqs[term])
        for term in weighted_doc_freqs
    }
    expected = [
        np.mean([idf[term] for term in record_terms.elements()] or 0)
        for record_terms in term_counts
    ]

    result = {
        row.log_id: row
        for row in queries.unlabelled_anomaly_scores(spark, sample_dir).collect()
    }
    scores = np.array([result[record["log_id"]].anomaly_score for record in records])
    ranks = [result[record["log_id"]]["rank"] for record in records]
    assert scores == pytest.approx(expected, abs=1e-6)
    assert ranks == [1 + (scores > score).sum() for score in scores]
    is_attack = np.array([record["label"] == 1 for record in records])
    assert is_attack[np.array(ranks) <= len(records) / 10].mean() > 3 * is_attack.mean()


@pytest.mark.usefixtures("either_size")
def test_repeated_probes_rank_first_and_labels_do_not_affect_rank(spark):
    benign_requests = [
        {
            "ip_address": f"10.0.0.{n}",
            "endpoint": f"/shop/items/{n % 20}",
            "method": "GET",
        }
        for n in range(200)
    ]
    # Synthetic path traversal attack.
    probe = {
        "ip_address": "10.0.0.250",
        "endpoint": "/cgi-bin/../../etc/passwd",
        "method": "TRACE",
    }
    labelled_request = {**benign_requests[0], "label": 1, "severity": "critical"}
    logs = make_logs_df(spark, [labelled_request, *benign_requests, *[probe] * 300])
    ranks = dict(
        collect_tuples(
            anomaly_scores(logs, TextSettings(excluded_fields=ATTACK_FIELDS)).select(
                "log_id", "rank"
            )
        )
    )
    assert ranks[501] == 1 and ranks[1] == ranks[2] > 300


def test_term_seen_once_outranks_term_seen_twice_in_large_vocabulary(spark):
    paths = ["once", "twice", "twice", *[f"page{n}" for n in range(2_500)] * 3]
    logs = make_logs_df(
        spark,
        [{"ip_address": str(n), "endpoint": path} for n, path in enumerate(paths)],
    )
    ranks = dict(
        collect_tuples(
            anomaly_scores(logs, TextSettings((), ("ip_address",))).select(
                "log_id", "rank"
            )
        )
    )
    assert [ranks[log_id] for log_id in (1, 2, 3, 4)] == [1, 2, 2, 4]


def test_more_terms_bypass_shuffle_on_larger_input_without_changing_scores(
    spark, monkeypatch
):
    logs = make_logs_df(
        spark,
        [{"ip_address": str(n), "endpoint": f"page{n % 3_500}"} for n in range(12_000)],
    )
    settings = TextSettings((), ("ip_address",))
    assert len(compute_term_rarities(logs, settings)[1].terms) == 6_000
    scores = collect_tuples(anomaly_scores(logs, settings))
    monkeypatch.setattr("loglantern.unsupervised.anomalies._MOST_COMMON_TERMS", 1)
    assert_same_rows(collect_tuples(anomaly_scores(logs, settings)), scores)
