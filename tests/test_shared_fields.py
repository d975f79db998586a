"""Tests for tokenising texts with shared fields. All texts are synthetic."""

from unittest.mock import patch

import pyarrow as pa
import pytest

from loglantern.features import term_matrix
from tests.brute_force import text_terms


def _extract_terms(texts, stop_words=()):
    result = term_matrix.extract_terms(texts, stop_words)
    return [
        result.terms.take(result.codes[result.rows == row]).to_pylist()
        for row in range(result.row_count)
    ]


def test_shared_field_is_tokenised_once():
    texts = [
        f'{{"agent":"Webrunner/5.0 (Desktop; Paneos 12) Loomkit/412.7","id":{n}}}'
        for n in range(100)
    ]
    original_split = term_matrix.pc.ascii_split_whitespace
    with patch.object(
        term_matrix.pc, "ascii_split_whitespace", wraps=original_split
    ) as split_spy:
        assert _extract_terms(pa.array(texts)) == list(map(text_terms, texts))
    assert (
        sum("webrunner" in text for text in split_spy.call_args.args[0].to_pylist())
        == 1
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [None, ""],
        [",", ",,"],
        [
            "aa,bb",
            None,
            ",aa,,the,x,bb,",
            "ΟΔΟΣ,ΟΔΟΣ.Α,ΣΑ",
            "",
            "É,éé,物流，物流",
            "bb,aa,aa",
        ],
    ],
)
def test_bigrams_span_commas_but_not_rows(texts):
    actual = _extract_terms(
        pa.array(["left, out", *texts], pa.large_string()).slice(1), ("the",)
    )
    assert actual == [text_terms(text or "", ("the",)) for text in texts]
