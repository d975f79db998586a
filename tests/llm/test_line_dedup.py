"""Tests that line deduplication removes common lines regardless of how documents are batched."""

import random
from collections import Counter

import pytest

from loglantern.llm.line_dedup import LineIndex, drop_common_lines, hash_lines
from tests.llm.support import ascii_lower, documents
from tests.support import physical_plan, collect_tuples


def brute_force(rows, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_counts = Counter(
        line_key
        for _, text in set(rows)
        for line_key in set(map(normalize, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or doc_counts[normalize(line)] < min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        ), "extra"


@pytest.mark.parametrize(
    ("batches", "either_size"),
    [(1, "broadcast"), (4, "salted")],
    indirect=["either_size"],
)
def test_matches_brute_force_on_edge_case_rows(spark, either_size, batches):
    rng = random.Random(1)
    line_pool = [f"line {i}" for i in range(90)] + [
        "Home",
        " HOME\t\r",
        "",
        " ",
        "É",
        "é",
        " home",
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 7))))
        for doc_id in range(60)
    ]
    rows += [
        (70, None),
        (71, ""),
        (None, "home\nno id"),
        (5, "home\nsecond text"),
        (72, "twice\n" * 9),
    ]
    rows += [(73, "delivered again")] * 4 + [
        (74, "\n".join(f"own {n}\nhome" for n in range(20_000)))
    ]
    result = drop_common_lines(documents(spark, rows), min_documents=3, batches=batches)
    actual = collect_tuples(
        result.select("doc_id", "text", "n_lines", "n_dropped", "lines")
    )
    assert Counter(actual) == Counter(brute_force(rows, 3))


def test_default_threshold_drops_lines_shared_by_ten_documents(spark):
    texts = [f"ten\nnine\nown {doc_id}" for doc_id in range(9)] + ["TEN "]
    result = dict(
        drop_common_lines(documents(spark, texts)).select("doc_id", "text").collect()
    )
    assert result == {doc_id: f"nine\nown {doc_id}" for doc_id in range(9)} | {9: ""}


def test_index_compacts_levels_and_resumes_across_jobs(spark, tmp_path):
    (tmp_path / "level-0-batches-0-0-interrupted").mkdir()
    deduplicated_texts = []
    for batch_id in range(5):
        index = LineIndex(spark, str(tmp_path), min_documents=2, runs_per_level=2)
        docs = documents(spark, [(batch_id, f"footer\nbody {batch_id}")])
        index.add(hash_lines(docs))
        deduplicated_texts.append(index.strip(docs, hash_lines(docs)).first().text)
    assert deduplicated_texts == [
        "footer\nbody 0",
        "body 1",
        "body 2",
        "body 3",
        "body 4",
    ]
    assert [run[:3] for run in index.runs()] == [(2, 0, 3), (0, 4, 4)]
    compacted_rows, latest_rows = (
        collect_tuples(spark.read.parquet(run.path)) for run in index.runs()
    )
    assert compacted_rows == sorted(compacted_rows) and sorted(
        row[2] for row in compacted_rows
    ) == [1, 1, 1, 1, 2]
    assert len(latest_rows) == 1


def test_empty_input_returns_no_rows(spark):
    result = drop_common_lines(documents(spark, []), batches=2)
    assert result.count() == 0 and "Python" not in physical_plan(result)
