"""Spark expressions that serialize records to text and extract terms from it.

A corpus is any DataFrame with a `text` column, so every step after `with_text` also works on text
that does not come from logs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.functions.json_text import record_json
from loglantern.functions.requests import is_suspicious
from loglantern.plans.sizing import collect_bounded, ensure_parallelism
from loglantern.schema import RECORD_FIELDS, json_key
from loglantern.sources.tables import read_table

MAX_STOP_WORDS = 100_000

# Both patterns match the same tokens in ASCII text; the second avoids Unicode category lookups.
_TOKEN = r"[\w\p{L}\p{N}]{2,}+"
_ASCII_TOKEN = r"\w\w+"
# Delimiters used in JSON and key=value text.
_SEPARATORS = r'|={}\[\]:,"'


@dataclass(frozen=True)
class TextSettings:
    """Stop words and fields to exclude from term extraction. Must match between training and scoring."""

    stop_words: tuple[str, ...] = ()
    excluded_fields: tuple[str, ...] = ()

    @classmethod
    def from_table(
        cls, stop_words: DataFrame, excluded_fields: Sequence[str] = ()
    ) -> "TextSettings":
        """Create settings from a stop word table with a `word` column."""
        rows = collect_bounded(stop_words.select("word"), MAX_STOP_WORDS, "stop words")
        return cls(tuple(sorted(row.word for row in rows)), tuple(excluded_fields))


def text_settings(
    spark: SparkSession, data_dir: str, excluded_fields: Sequence[str] = ()
) -> TextSettings:
    """Create text settings from the stop word table in `data_dir`."""
    return TextSettings.from_table(
        read_table(spark, data_dir, "stop_words"), excluded_fields
    )


def with_label(logs: DataFrame) -> DataFrame:
    """Binarize `label`. Any label other than 1, including a missing one, becomes 0."""
    return logs.withColumn(
        "label", is_suspicious().cast("int") if "label" in logs.columns else F.lit(0)
    )


def drop_label(logs: DataFrame, excluded_fields: Sequence[str] = ()) -> DataFrame:
    """Drop the label and excluded fields so they cannot leak into model features."""
    return logs.drop("label", *excluded_fields)


def text_fields(logs: DataFrame, excluded_fields: Sequence[str] = ()) -> list[str]:
    """Return the record fields to serialize, in schema order regardless of the DataFrame's column order."""
    feature_columns = drop_label(logs, excluded_fields).columns
    return [name for name in RECORD_FIELDS if name in feature_columns]


def with_text(logs: DataFrame, excluded_fields: Sequence[str] = ()) -> DataFrame:
    """Add `text`: the record's non-null fields as a JSON object, so that keys become terms too.

    Raw records (those with a `members` column) are serialized as is, including nulls and unknown keys.
    """
    logs = ensure_parallelism(logs, "log_id") if "log_id" in logs.columns else logs
    if "members" in logs.columns:
        excluded_keys = ["log_id", "label", *map(json_key, excluded_fields)]
        return logs.withColumn(
            "text",
            F.to_json(F.map_filter("members", lambda key, _: ~key.isin(excluded_keys))),
        )
    return logs.withColumn("text", record_json(text_fields(logs, excluded_fields)))


def normalize_text(text: Column | str, strip_apostrophes: bool = False) -> Column:
    """Lowercase and trim the text, collapsing each run of separators and whitespace into one space."""
    apostrophe = "'" if strip_apostrophes else ""
    return F.trim(
        F.lower(
            F.regexp_replace(
                text, rf"[{_SEPARATORS}{apostrophe}\p{{IsWhite_Space}}]+", " "
            )
        )
    )


def with_cleaned_texts(corpus: DataFrame) -> DataFrame:
    """Add normalized `training_text` (apostrophes kept) and `scoring_text` (apostrophes stripped)."""
    stripped = F.when(
        F.col("text").contains("'"), normalize_text("text", strip_apostrophes=True)
    )
    with_training_text = corpus.withColumn("training_text", normalize_text("text"))
    return with_training_text.withColumn(
        "scoring_text", F.coalesce(stripped, "training_text")
    )


def tokenize(corpus: DataFrame) -> DataFrame:
    """Add `tokens`: runs of two or more letters, numerals or underscores in the lowercased text."""
    ascii_tokens, unicode_tokens = (
        F.regexp_extract_all(F.lower("text"), F.lit(regex), 0)
        for regex in (_ASCII_TOKEN, _TOKEN)
    )
    return corpus.withColumn(
        "tokens",
        F.when(F.octet_length("text") == F.length("text"), ascii_tokens).otherwise(
            unicode_tokens
        ),
    )


def remove_stop_words(tokenized: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add `kept_tokens`: the tokens with stop words removed, preserving order and duplicates."""
    return tokenized.withColumn(
        "kept_tokens", F.filter("tokens", lambda token: ~token.isin(*stop_words))
    )


def _join_with_space(left: Column, right: Column) -> Column:
    """Join two strings with a space. In a lambda `concat_ws` is much slower than `concat`, so it only handles nulls."""
    return F.coalesce(F.concat(left, F.lit(" "), right), F.concat_ws(" ", left, right))


def ngram_terms(
    tokenized: DataFrame, column: str = "kept_tokens", sizes: Sequence[int] = (1, 2)
) -> DataFrame:
    """Add `terms`: the space-separated n-grams for each n in `sizes`, in that order."""
    tokens = F.col(column)

    def build_ngrams(size: int) -> Column:
        count = F.greatest(F.size(tokens) - size + 1, F.lit(0))
        ngrams = F.slice(tokens, 1, count)
        for position in range(2, size + 1):
            ngrams = F.zip_with(
                ngrams, F.slice(tokens, position, count), _join_with_space
            )
        return ngrams

    return tokenized.withColumn(
        "terms",
        F.concat(*[tokens if size == 1 else build_ngrams(size) for size in sizes]),
    )
