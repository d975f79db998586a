"""Single-machine reference implementations of TF-IDF, logistic regression and graph search."""

import json
from collections import Counter, defaultdict

import numpy as np
import regex

from loglantern.schema import RECORD_FIELDS, json_key
from tests.support import read_table_rows


def text_terms(text, stop_words=()):
    tokens = [
        token
        for token in regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower())
        if token not in stop_words
    ]
    return tokens + [" ".join(bigram) for bigram in zip(tokens, tokens[1:])]


def load_logs_and_term_counts(data_dir, excluded_fields=()):
    """Return the log records in `data_dir` and an array with one term Counter per record."""
    stop_words = {row["word"] for row in read_table_rows(data_dir, "stop_words")}
    records = read_table_rows(data_dir, "request_logs")
    fields = [name for name in RECORD_FIELDS if name not in ("label", *excluded_fields)]
    payloads = [
        {json_key(name): record[name] for name in fields if record[name] is not None}
        for record in records
    ]
    texts = [
        json.dumps(payload, ensure_ascii=False, default=lambda ts: str(ts)[:19])
        for payload in payloads
    ]
    return records, np.array([Counter(text_terms(text, stop_words)) for text in texts])


def fit_idf(documents, vocab_size=4000):
    term_counts, doc_freqs = Counter(), Counter()
    for document in documents:
        term_counts.update(document)
        doc_freqs.update(document.keys())
    vocabulary = sorted(term_counts, key=lambda term: (-term_counts[term], term))[
        :vocab_size
    ]
    return {
        term: np.log((1 + len(documents)) / (1 + doc_freqs[term])) + 1
        for term in sorted(vocabulary)
    }


def features(documents, idf):
    """Build a dense, L2-normalised TF-IDF matrix with a leading intercept column of ones."""
    term_index = {term: i for i, term in enumerate(idf)}
    matrix = np.zeros((len(documents), len(idf)))
    for row, document in enumerate(documents):
        for term in document.keys() & term_index.keys():
            matrix[row, term_index[term]] = document[term] * idf[term]
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.column_stack(
        [np.ones(len(matrix)), matrix / np.where(norms > 0, norms, 1)]
    )


def predict_probabilities(matrix, coefficients):
    return 1 / (1 + np.exp(-matrix @ coefficients))


def log_losses(matrix, labels, coefficients):
    logits = matrix @ coefficients
    return np.logaddexp(0, logits) - labels * logits


def objective(matrix, labels, coefficients):
    return (
        log_losses(matrix, labels, coefficients).sum()
        + coefficients[1:] @ coefficients[1:] / 2
    )


def _solve_conjugate_gradient(matvec, rhs):
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while residual @ residual > 1e-6 * (rhs @ rhs):
        product = matvec(direction)
        step_size = (residual @ residual) / (direction @ product)
        solution = solution + step_size * direction
        prev_residual = residual
        residual = residual - step_size * product
        direction = (
            residual
            + (residual @ residual) / (prev_residual @ prev_residual) * direction
        )
    return solution


def fit_exact_coefficients(matrix, labels, c=1.0):
    """Fit L2-regularised logistic regression to convergence with Newton's method and return the coefficients."""
    penalty = np.concatenate([[0.0], np.full(matrix.shape[1] - 1, 1 / c)])
    coefficients = np.zeros(matrix.shape[1])
    for _ in range(50):
        probabilities = predict_probabilities(matrix, coefficients)
        gradient = matrix.T @ (probabilities - labels) + penalty * coefficients
        if np.abs(gradient).max() < 1e-8:
            return coefficients
        curvature = probabilities * (1 - probabilities)
        coefficients -= _solve_conjugate_gradient(
            lambda v: matrix.T @ (curvature * (matrix @ v)) + penalty * v, gradient
        )
    raise AssertionError("Newton's method did not converge")


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def shortest_path_lengths(adjacency, source):
    """Return the hop count from `source` to each reachable node, using breadth-first search."""
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances
