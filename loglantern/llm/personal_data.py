"""Detect personal data by matching known formats, then bootstrapping from their contexts.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. Their surrounding words are
context patterns, and every other identifier-like token is a candidate. Patterns and instances form a
bipartite graph that is scored iteratively (as in Pantel and Pennacchiotti, 2006): a pattern by the fraction
of its instances that are trusted, a candidate by the patterns it appears in. Accepted candidates add support
for further patterns. All logic uses native Spark expressions, and texts are scanned only once.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    unpack_row,
    join_on_document_key,
)
from loglantern.operators.skew import join_lookup
from loglantern.plans.scratch import (
    materialize,
    scratch_folder,
    write_with_metrics,
    write_and_reload,
)
from loglantern.plans.sizing import ensure_parallelism

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

_CONTEXT_CHARACTERS = 48


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    return F.length(_extract_digits(value)).between(13, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


class _Format(NamedTuple):
    sign: str
    pattern: str
    is_valid: Callable[[Column], Column]


# `sign` is a prefilter regex: texts that fail it skip the full pattern. The lookbehinds and possessive quantifiers
# do not affect the matches; they keep matching linear and avoid stack overflows on long alphanumeric runs.
_FORMATS = {
    "email": _Format(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": _Format(
        r"\.[0-9]++\.[0-9]",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ipv4_address,
    ),
    "card": _Format(
        "[0-9](?:[ -]?[0-9]){12}", "[0-9](?:[ -]?[0-9])++", _is_card_number
    ),
    "phone": _Format(
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    DISCOVERED_KIND: _Format(
        "[0-9@]",
        r"(?<![\p{L}0-9])(?<![\p{L}0-9][._@/+-])(?=(?:\p{L}++[._/+-]?)*+[0-9@])[\p{L}0-9]++(?:[._@/+-][\p{L}0-9]++)*+",
        lambda value: F.length(value) >= 6,
    ),
}


def _build_context_patterns(left_context: Column, right_context: Column) -> Column:
    """Build up to four context patterns from the adjacent words, such as `write to _` and `to _ today`."""
    left_words, right_words = (
        F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)
        for context in (left_context, right_context)
    )
    far_left, near_left = (
        F.try_element_at(left_words, F.lit(index)) for index in (-2, -1)
    )
    near_right, far_right = (
        F.try_element_at(right_words, F.lit(index)) for index in (1, 2)
    )
    placeholder, space = F.lit(" _ "), F.lit(" ")
    templates = [
        (near_left, placeholder),
        (far_left, space, near_left, placeholder),
        (near_left, placeholder, near_right),
        (placeholder, near_right, space, far_right),
    ]
    return F.array_compact(
        F.array(*[F.trim(F.concat(*template)) for template in templates])
    )


def extract_mentions(docs: DataFrame) -> DataFrame:
    """Return the document key, `kind`, `start`, `end`, `value` and `patterns` of every seed and candidate.

    Matches of the same kind are leftmost and non-overlapping. Candidates that overlap a seed are dropped.
    """
    text = F.col("text")
    kind = F.col("kind")
    value = F.col("value")
    match_exprs = [
        F.when(
            text.rlike(fmt.sign),
            F.struct(
                F.lit(name).alias("kind"),
                F.regexp_extract_all(text, F.lit(fmt.pattern), 0).alias("values"),
                F.split(text, fmt.pattern).alias("gaps"),
            ),
        )
        for name, fmt in _FORMATS.items()
    ]
    left_context = F.col("gaps")[F.col("place")]
    right_context = F.col("gaps")[F.col("place") + 1]
    matches = (
        ensure_parallelism(docs.select("doc_id", "text"))
        .filter(text.rlike(_FORMATS[DISCOVERED_KIND].sign))
        .select(*document_key(), "text")
        .select(*DOCUMENT_KEY, F.inline(F.array(*match_exprs)))
        .select("*", F.posexplode("values").alias("place", "value"))
        .select(
            *DOCUMENT_KEY,
            "kind",
            "place",
            "value",
            (F.length(left_context) + F.length(value)).alias("advance"),
            F.right(left_context, F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left(right_context, F.lit(_CONTEXT_CHARACTERS)).alias("after"),
        )
        .distinct()
    )
    doc_window = Window.partitionBy(*DOCUMENT_KEY)
    valid_matches = (
        matches.repartition(*DOCUMENT_KEY)
        .withColumn(
            "end",
            F.sum("advance").over(
                Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("place")
            ),
        )
        .withColumn("start", F.col("end") - F.length(value))
        .filter(
            F.coalesce(
                *[
                    F.when(kind == name, fmt.is_valid(value))
                    for name, fmt in _FORMATS.items()
                ]
            )
        )
    )
    # Order seeds by start and candidates by end, so a candidate's window covers all seeds that start before it ends.
    is_seed = kind != DISCOVERED_KIND
    offset_window = doc_window.orderBy(
        F.when(is_seed, F.col("start")).otherwise(F.col("end") - 1)
    )
    return (
        valid_matches.withColumn(
            "seed_end",
            F.max(F.when(is_seed, F.col("end")).otherwise(0)).over(offset_window),
        )
        .filter(is_seed | (F.col("seed_end") <= F.col("start")))
        .withColumn(
            "patterns", _build_context_patterns(F.col("before"), F.col("after"))
        )
        .select(*DOCUMENT_KEY, "kind", "start", "end", "value", "patterns")
    )


def _select_trusted_patterns(
    edges: DataFrame,
    accepted_candidates: DataFrame,
    min_support: int,
    min_confidence: float,
) -> DataFrame:
    instances = edges.select("pattern", "value", "is_seed").distinct()
    support = F.count_if(F.col("is_seed") | F.col("confidence").isNotNull())
    return (
        join_lookup(
            instances, accepted_candidates, ["value"], salt_from="pattern", how="left"
        )
        .groupBy("pattern")
        .agg(
            (support / (F.count("*") + 1)).alias("confidence"), support.alias("support")
        )
        .filter(
            (F.col("support") >= min_support) & (F.col("confidence") >= min_confidence)
        )
    )


def _select_accepted_candidates(
    edges: DataFrame, patterns: DataFrame, min_confidence: float
) -> DataFrame:
    """Filter candidates by mean best-pattern confidence per context, rejecting those mostly in untrusted contexts."""
    return (
        join_lookup(
            edges.filter("not is_seed"),
            patterns,
            ["pattern"],
            salt_from="value",
            how="left",
        )
        .groupBy("value", "context")
        .agg(F.coalesce(F.max("confidence"), F.lit(0.0)).alias("best"))
        .groupBy("value")
        .agg(F.avg("best").alias("confidence"))
        .filter(F.col("confidence") >= min_confidence)
    )


def _bootstrap_spans(
    docs: DataFrame, rounds: int, min_support: int, min_confidence: float
) -> DataFrame:
    with scratch_folder(docs.sparkSession, "bootstrap") as scratch_dir:
        mentions = write_and_reload(extract_mentions(docs), f"{scratch_dir}/mentions")
        edges = mentions.select(
            "value",
            (F.col("kind") != DISCOVERED_KIND).alias("is_seed"),
            F.xxhash64("patterns").alias("context"),
            F.explode("patterns").alias("pattern"),
        )
        edges = write_and_reload(edges.distinct(), f"{scratch_dir}/edges")
        accepted_candidates, previous_count = (
            edges.select("value", F.lit(0.0).alias("confidence")).limit(0),
            0,
        )
        for iteration in range(rounds):
            patterns = _select_trusted_patterns(
                edges, accepted_candidates, min_support, min_confidence
            )
            accepted_candidates = _select_accepted_candidates(
                edges,
                write_and_reload(patterns, f"{scratch_dir}/patterns-{iteration}"),
                min_confidence,
            )
            accepted_candidates, metrics = write_with_metrics(
                accepted_candidates, f"{scratch_dir}/accepted-{iteration}"
            )
            if metrics["rows"] == previous_count:
                break
            previous_count = metrics["rows"]

        confidence = F.when(F.col("kind") != DISCOVERED_KIND, 1.0).otherwise(
            F.col("confidence")
        )
        span = F.struct("start", "end", "kind", confidence.alias("confidence"))
        spans = (
            join_lookup(
                mentions, accepted_candidates, ["value"], salt_from="id_key", how="left"
            )
            .filter(confidence.isNotNull())
            .groupBy(*DOCUMENT_KEY)
            .agg(F.sort_array(F.collect_list(span)).alias("spans"))
        )
        return materialize(spans, "personal-data")


def find_personal_data(
    docs: DataFrame, rounds: int = 3, min_support: int = 3, min_confidence: float = 0.6
) -> DataFrame:
    """Add a `spans` column of personal data matches, as `(start, end, kind, confidence)` sorted by start.

    Offsets are in code points, end-exclusive. A pattern is trusted if it matches at least `min_support`
    distinct trusted instances and its confidence is at least `min_confidence`. Candidates must meet the same
    confidence threshold. Bootstrapping runs for at most `rounds` iterations.

    Null or empty texts have no spans. Duplicate rows count once toward a pattern's support, but each gets its
    spans, as do rows with null or duplicate IDs. Texts are never truncated, an existing `spans` column is
    overwritten, and empty input returns an empty DataFrame.
    """
    spans = _bootstrap_spans(docs, rounds, min_support, min_confidence)
    return unpack_row(
        join_on_document_key(docs, spans), spans=F.coalesce("spans", F.array())
    )
