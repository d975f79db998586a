"""Tests for the initial passes of a large-scale fit, forced to run on small inputs. All texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from loglantern.features import vocabulary as vocabularies
from loglantern.features.text import TextSettings
from loglantern.features.tokenized import tokenized
from loglantern.sources.tables import local_table

SETTINGS = TextSettings(("the",))


@pytest.mark.parametrize(
    "texts, size, counts_all_pairs",
    [
        (
            [f"get the page id{n} get page w{n % 3} ok" for n in range(30)]
            + [None, "", "the"],
            8,
            False,
        ),
        (["aa bb aa bb", "cc"], 20, False),
        (["aa zz", "bb yy", "cc xx"], 3, True),
        (["", None], 3, False),
    ],
)
def test_pruning_bigrams_by_word_frequency_preserves_vocabulary(
    spark, monkeypatch, texts, size, counts_all_pairs
):
    corpus = local_table(spark, [(text, 0) for text in texts], "text string, label int")
    expected = vocabularies.fit_vocabulary(corpus, SETTINGS, size)
    count_terms = vocabularies.count_terms
    calls = []
    monkeypatch.setattr(vocabularies, "_WORDS_FIRST_FROM_TEXTS", 0)
    monkeypatch.setattr(
        vocabularies, "count_terms", lambda *args: calls.append(1) or count_terms(*args)
    )
    with tokenized(corpus, SETTINGS.stop_words) as tokens:
        actual = vocabularies.fit_vocabulary_from_tokens(
            tokens, len(texts), SETTINGS, size
        )
    assert (
        actual.terms == expected.terms and actual.idf.tolist() == expected.idf.tolist()
    )
    assert bool(calls) == counts_all_pairs
