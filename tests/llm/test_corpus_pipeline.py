"""Tests that each pipeline stage removes only the content it targets."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    make_document_table,
    random_words,
    records,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import text

BENCHMARK_ITEM = " ".join(random_words("item", 30))


def write_corpus(corpus_dir, rows, labels_by_id):
    pq.write_table(
        with_conflicting_columns(make_document_table(rows)),
        corpus_dir / "documents.parquet",
    )
    labels = {
        "doc_id": pa.array(labels_by_id.keys(), pa.int64()),
        "toxic": pa.array(labels_by_id.values(), pa.int32()),
    }
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {n: text(n, 100, 5 * (n < 40)) for n in range(240)}
    texts |= {n: f"{texts[n]}\nAll rights reserved" for n in range(100, 112)}
    texts |= {
        300: "all rights reserved",
        301: texts[50],
        302: f"{texts[51]} more",
        303: f"{text(303, 80, 0)} {BENCHMARK_ITEM}",
    }
    rows = [
        (n, body, "en", "hot" if n % 4 else f"small{n % 8}")
        for n, body in texts.items()
    ]
    rows += [
        rows[60],
        (304, None, None, None),
        (305, "", "en", "hot"),
        (None, text(306, 60_000, 0), None, "hot"),
    ]
    corpus_dir = write_corpus(tmp_path, rows, {n: int(n < 40) for n in range(10, 240)})

    docs, removed_ids, row_counts = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        [],
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{corpus_dir}/{name}")
        assert docs.schema == input_docs.schema
        removed_ids.append(
            {row["doc_id"] for row in records(input_docs)}
            - {row["doc_id"] for row in records(docs)}
        )
        row_counts.append(docs.count())
    assert removed_ids == [set(range(40)), {300}, {301, 302}, {303}]
    assert row_counts == [208, 207, 204, 203]
    assert docs.filter("text like '%rights%' or n_chars != length(text)").isEmpty()

    mix = records(corpus_pipeline.mixed_to_target_weights(spark, docs, corpus_dir))
    assert len({row["position"] for row in mix}) == len(mix)
    assert (
        sum(row["source"] != "hot" for row in mix)
        == 51
        < sum(row["source"] == "hot" for row in mix)
        < 110
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    mix = corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}))
    assert mix.count() == 0 and {"doc_id", "text", "position"} <= set(mix.columns)
