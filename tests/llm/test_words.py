"""Tests that the batch tokenizers match reference regexes and that distinct words get distinct hashes."""

from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from loglantern.llm.frames import sum_partition_vectors
from loglantern.llm.words import slice_batches, plain_words, spaced_words, count_words
from tests.llm.support import documents, tokenize

TEXTS = st.lists(
    st.text("abAB9 \t\n\x0b\x00\x1c éÉß—字😀.", max_size=40), min_size=1, max_size=5
)


def split_by_text(words, values):
    return [list(values[start:end]) for start, end in zip(words.first, words.first[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_spaced_words_splits_on_ascii_whitespace_only(texts):
    words = spaced_words(pa.array(["skipped", *texts]).slice(1))
    assert split_by_text(words, words.strings().to_pylist()) == [
        tokenize(text) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS)
def test_plain_words_extracts_alphanumeric_tokens(texts):
    words = plain_words(pa.array(texts))
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()) for text in texts]
    assert split_by_text(words, words.strings().to_pylist()) == expected


@settings(deadline=None)
@given(st.lists(st.text("a\x00b", min_size=1, max_size=26), max_size=30))
def test_word_hashes_are_deterministic_and_collision_free(words):
    hashes = spaced_words(pa.array([" ".join(words + words)])).hashes().tolist()
    assert len(set(zip(words + words, hashes))) == len(set(words)) == len(set(hashes))


def test_slice_batches_preserves_rows_and_limits_slice_size():
    texts = ["a" * 4, "", "b" * 50, "c" * 6, "d" * 4, "e"]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches(
            iter([pa.record_batch({"text": texts})]), max_bytes=10
        )
    ]
    assert slices == [texts[:2], texts[2:3], texts[3:5], texts[5:]]


def test_word_counts_cover_all_texts(spark):
    texts = ["A a b", None, "", "b\nÉ é", "A a b"]
    expected = Counter(word for text in texts for word in tokenize(text))
    assert (
        dict(count_words(documents(spark, texts), spaced_words).collect()) == expected
    )


def test_sums_vectors_across_partitions_and_chunks(spark):
    def compute_histograms(batches):
        return (
            np.bincount(batch["id"].to_numpy() % 1500, minlength=1500)
            for batch in batches
        )

    assert (
        sum_partition_vectors(
            spark.range(0, 3100, numPartitions=5), compute_histograms, 1500
        ).tolist()
        == [3] * 100 + [2] * 1400
    )
