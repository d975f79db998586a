"""Score requests with a trained model. Scoring is partition-local and requires no shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.classifier.model import LinearModel
from loglantern.features.term_matrix import extract_terms, tfidf
from loglantern.features.text import with_label, with_text
from loglantern.functions.requests import class_name, is_suspicious
from loglantern.plans.barriers import with_column_once

DISPLAY_FIELDS = (
    "log_id",
    "logged_at",
    "ip_address",
    "method",
    "endpoint",
    "status_code",
)


def score_text(text: Column | str, model: LinearModel) -> Column:
    """Return a struct of the model `score`, term count (`terms`) and in-vocabulary term count (`known_terms`)."""
    vocabulary = model.vocabulary

    @F.arrow_udf("score double, terms bigint, known_terms bigint")
    def score_text_batch(texts: pa.Array) -> pa.Array:
        terms = extract_terms(texts, vocabulary.settings.stop_words)
        matrix = tfidf(terms, vocabulary.terms, vocabulary.idf)
        columns = [
            model.scores(matrix),
            np.bincount(terms.rows, minlength=len(texts)),
            matrix.row_sums(matrix.counts),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "terms", "known_terms"])

    return score_text_batch(text)


def score_text_with_models(text: Column | str, models: Sequence[LinearModel]) -> Column:
    """Return an array with one score per model. The text is tokenized once per distinct stop word list."""

    @F.arrow_udf("array<double>")
    def score_batch(texts: pa.Array) -> pa.Array:
        terms_cache, scores = {}, []
        for model in models:
            vocabulary = model.vocabulary
            stop_words = model.vocabulary.settings.stop_words
            if stop_words not in terms_cache:
                terms_cache[stop_words] = extract_terms(texts, stop_words)
            scores.append(
                model.scores(
                    tfidf(terms_cache[stop_words], vocabulary.terms, vocabulary.idf)
                )
            )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(models)
        return pa.ListArray.from_arrays(offsets, np.column_stack(scores).ravel())

    return score_batch(text)


def score_corpus(corpus: DataFrame, model: LinearModel) -> DataFrame:
    """Replace `text` with the `score_text` fields, the positive-class `probability` and the `flagged` prediction."""
    return (
        with_column_once(corpus, "_assessed", score_text("text", model))
        .select(*[name for name in corpus.columns if name != "text"], "_assessed.*")
        .withColumns(
            {
                "probability": 1 / (1 + F.exp(-F.col("score"))),
                "flagged": F.col("score") > 0,
            }
        )
    )


def score_logs(logs: DataFrame, model: LinearModel) -> DataFrame:
    """Score batch or streaming logs, applying the same preprocessing used to train the model."""
    return score_corpus(
        with_text(with_label(logs), model.vocabulary.settings.excluded_fields), model
    )


def with_class_names(scored: DataFrame) -> DataFrame:
    """Add `true_label` and `predicted_label` columns with the values SUSPICIOUS or NORMAL."""
    label_cols = {
        "true_label": class_name(is_suspicious()),
        "predicted_label": class_name(F.col("flagged")),
    }
    return scored.withColumns(label_cols)


def prediction_table(scored: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the available display columns, the true and predicted labels, and any `extra_cols`."""
    display_cols = [name for name in DISPLAY_FIELDS if name in scored.columns]
    return with_class_names(scored).select(
        *display_cols, "true_label", "predicted_label", *extra_cols
    )


def explain_flags(
    logs: DataFrame, model: LinearModel, terms_per_record: int = 3
) -> DataFrame:
    """Return the terms with the largest positive score contributions for each flagged request."""
    vocabulary = model.vocabulary

    @F.arrow_udf("array<struct<rank: double, term: string>>")
    def get_contributing_terms(texts: pa.Array) -> pa.Array:
        matrix = vocabulary.features(texts)
        contributions = matrix.values * model.weights[matrix.columns]
        mask = (model.scores(matrix) > 0)[matrix.rows] & (contributions > 0)
        return matrix.row_lists(
            mask,
            rank=-contributions[mask],
            term=vocabulary.terms.take(matrix.columns[mask]),
        )

    top_terms = F.slice(
        F.sort_array(get_contributing_terms("text")), 1, terms_per_record
    )
    return (
        with_text(logs, vocabulary.settings.excluded_fields)
        .select("log_id", F.posexplode(top_terms).alias("position", "reason"))
        .withColumns(
            {"place": F.col("position") + 1, "contribution": -F.col("reason.rank")}
        )
        .select("log_id", "place", "reason.term", "contribution")
    )
