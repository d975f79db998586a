"""Tests for minimum-cost segmentation and secret classification by guess cost. All credentials here are fake."""

import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglantern.llm import guess_cost
from loglantern.llm.secret_scan import FORMAT_KINDS, find_secrets
from tests.llm.support import collect_by_id, documents, records

RANKS = {"dragon": 7, "summer": 300, "drag": 900, "sum": 40}
FORMATS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def format_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["Dr4gon", "summer", "1999", "0712", "qwer", "aaa", "x", "7", "!", "İ"]
        ),
        max_size=5,
    )
)
def test_segmentation_has_minimum_cost(fragments):
    value = "".join(fragments)
    guessable_segments = list(guess_cost.find_guessable_segments(value, RANKS))

    @cache
    def compute_min_cost(start):
        ends = range(start + 1, len(value) + 1)
        candidates = [
            (end, sum(map(guess_cost.character_cost, value[start:end]))) for end in ends
        ]
        candidates += [
            (segment.end, segment.cost)
            for segment in guessable_segments
            if segment.start == start
        ]
        return min(
            (
                cost + guess_cost.SEGMENT_COST + compute_min_cost(end)
                for end, cost in candidates
            ),
            default=0,
        )

    segments = guess_cost.find_min_cost_segmentation(value, RANKS)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert guess_cost.total_cost(segments) == pytest.approx(compute_min_cost(0))


def test_detects_each_segment_kind():
    expected_kinds = {
        "Dr4gon": "word",
        "24.12.1999": "date",
        "zxcvbn": "walk",
        "K#q": "brute_force",
        "hahahaha": "repeat",
    }
    value = "".join(expected_kinds)
    assert {
        value[segment.start : segment.end]: segment.kind
        for segment in guess_cost.find_min_cost_segmentation(value, RANKS)
    } == expected_kinds


def test_format_spans_match_reference_regexes(spark):
    fragments = [
        "Token",
        "API_KEY",
        "paſſword",
        "toKen",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "abc",
        "😀",
    ]
    fragments += ["AKIA", "EXAMPLE0", "0123456789ab"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)
    ] + [None, ""]
    rows_by_id = collect_by_id(find_secrets(documents(spark, texts), dictionary=[]))
    for doc_id, text in enumerate(texts):
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in rows_by_id[doc_id]["spans"]
        ]
        assert [span for span in spans if span[0] in FORMAT_KINDS] == format_spans(text)


def test_classifies_values_in_credential_contexts_by_guess_cost(spark):
    cases = {
        "my password is x9$Lq!v2Rz#8.": ("strong", "x9$Lq!v2Rz#8"),
        "é😀 passphrase: 'Summer 2019'": ("weak", "Summer 2019"),
        "postgres://admin:qwerty@db.example.org": ("weak", "qwerty"),
        "run --token Zk83hfLw0PqA71": ("strong", "Zk83hfLw0PqA71"),
        "Authorization: Bearer eyJh.Zk83hfLw0P": ("strong", "eyJh.Zk83hfLw0P"),
        "a password is required, as required in summer and next summer": None,
        "pwd = ******** or pwd = xxxxxxxx": None,
        "secret=${VAULT_VALUE} pwd=<yours> pwd=os.environ['X']": None,
        "x9$Lq!v2Rz#8 without any context": None,
    }
    rows_by_id = collect_by_id(find_secrets(documents(spark, list(cases))))
    for doc_id, (text, expected) in enumerate(cases.items()):
        spans = rows_by_id[doc_id]["spans"]
        actual = [
            (span["kind"], text[span["start"] : span["end"]])
            for span in spans
            if span["segments"]
        ]
        assert actual == ([expected] if expected else []), text


def test_handles_edge_case_rows(spark):
    long_text = (
        "word " * 200_000
        + "pwd="
        + "".join(random.Random(0).choices("GHJKmnpq2345", k=20_000))
    )
    result_rows = records(
        find_secrets(
            documents(
                spark,
                [(None, "pwd=Zk83hfLw"), (1, long_text), (1, long_text), (1, None)],
            )
        )
    )
    assert sorted([span["end"] for span in row["spans"]] for row in result_rows) == [
        [],
        [12],
        [len(long_text)],
        [len(long_text)],
    ]
    assert find_secrets(documents(spark, [])).count() == 0
