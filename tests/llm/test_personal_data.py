"""Tests for PII detection: matching known formats and discovering other identifiers from their contexts."""

import random
import re

from loglantern.llm.personal_data import DISCOVERED_KIND, find_personal_data
from tests.llm.support import documents, capture_python_plan_nodes, records


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def format_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_discovered_values(df):
    spans = [(row["text"], span) for row in records(df) for span in row["spans"]]
    return {
        text[span["start"] : span["end"]]
        for text, span in spans
        if span["kind"] == DISCOVERED_KIND
    }


def test_format_spans_match_reference_regexes(spark):
    # Synthetic addresses and numbers, concatenated at random.
    fragments = [
        "a@b.co",
        "_x@y.z",
        "@",
        ".",
        "-",
        " ",
        " ",
        "😀é",
        "\n",
        "192.0.2.1",
        "256.1.1.1",
        "0001.02.3.255",
    ]
    fragments += [
        "1",
        "+",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (202) 555-0143",
        "+12 345",
        "word",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    rows = [
        *texts,
        None,
        "",
        (None, "a@b.co"),
        (0, texts[0]),
        (0, "x 192.0.2.7"),
        (0, "x 192.0.2.7"),
    ]
    result_rows = []
    assert not capture_python_plan_nodes(
        spark,
        lambda: result_rows.extend(records(find_personal_data(documents(spark, rows)))),
    )
    assert len(result_rows) == len(rows)
    for row in result_rows:
        seed_spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["kind"] != DISCOVERED_KIND
        ]
        assert sorted(seed_spans) == sorted(format_spans(row["text"])), row["text"]
        discovered_spans = [
            span for span in row["spans"] if span["kind"] == DISCOVERED_KIND
        ]
        assert not any(
            span["start"] < end and start < span["end"]
            for span in discovered_spans
            for _, start, end in seed_spans
        )


def test_bootstraps_identifiers_from_seeds_over_two_rounds(spark, either_size):
    # Synthetic addresses, handles and part numbers.
    texts = [f"Please write to user{i}@example.org today" for i in range(40)]
    texts += [f"please write to handle_{i}x today" for i in range(8)]
    texts += [
        f"or write to handle_{i}x {suffix}"
        for i in range(8)
        for suffix in ("now", "soon")
    ]
    texts += [f"signed by handle_{i}x" for i in range(8)] + ["signed by ZX-99812"]
    texts += [f"order part AB-{i}000 online" for i in range(20)] + [
        "order part 192.0.2.9 online"
    ]
    texts += ["quoted as one@example.org"] * 50 + ["quoted as REF-123456"]
    docs = documents(spark, texts)
    handles = {f"handle_{i}x" for i in range(8)}
    assert collect_discovered_values(find_personal_data(docs, rounds=1)) == handles
    assert collect_discovered_values(find_personal_data(docs)) == handles | {"ZX-99812"}


def test_finds_spans_after_long_repetitive_prefixes(spark):
    prefixes = [
        "a" * 300_000,
        "7" * 300_000,
        "1 " * 150_000,
        "a-" * 150_000,
        "a@b.co " * 20_000,
    ]
    result_rows = records(
        find_personal_data(
            documents(
                spark, [f"{prefix}; z@example.org 192.0.2.1" for prefix in prefixes]
            )
        )
    )
    assert sorted(len(row["spans"]) for row in result_rows) == [2, 2, 2, 2, 20_002]
    assert all(row["spans"][-1]["end"] == len(row["text"]) for row in result_rows)


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
