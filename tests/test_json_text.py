"""Tests for JSON object validation. The lines are synthetic, and some are intentionally malformed."""

from unittest.mock import patch

from pyspark.sql import functions as F

from loglantern.functions.json_text import is_object, parse_object
from loglantern.sources.tables import local_table


def test_ordinary_lines_reuse_the_same_envelope_keys(spark):
    lines_df = local_table(
        spark, [(f'{{"id": {n}}}',) for n in range(20)], "line string"
    )
    with patch.object(F, "from_json", wraps=F.from_json) as from_json_spy:
        is_object(F.col("line"))
    keys = F.json_object_keys(
        F.get_json_object(from_json_spy.call_args.args[0], "$.found")
    )
    assert lines_df.select(F.explode(keys)).distinct().count() == 2


def test_rejects_json_envelope_injection(spark):
    key_variants = [
        "/~~",
        r"\/~~",
        r"/~\u007e",
        r"/\u007E~",
        r"/\u007e\u007e",
        "/~",
        "/",
    ]
    injected = [
        f'{{"a": 1}}],"{key}":[]}}}}{suffix}'
        for key in key_variants
        for suffix in ("", " more")
    ]
    valid = ['{"a": 1}', '{"~~": "/~~"}', r'{"a": "\u007e"}', "{}"]
    lines_df = local_table(
        spark,
        [(line,) for line in [*injected, *valid, "{}{}", "{},{}", '{"a": "']],
        "line string",
    )
    for predicate in (
        is_object(F.col("line")),
        parse_object(F.col("line"), "map<string,string>").isNotNull(),
    ):
        assert sorted(
            row.line for row in lines_df.filter(predicate).collect()
        ) == sorted(valid)
