"""Flag requests based on recent activity from the same IP address, which per-record text features cannot capture."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.classifier.model import INTERCEPT_TERM
from loglantern.classifier.training import require_both_classes
from loglantern.errors import InputError
from loglantern.features.text import with_label
from loglantern.functions.requests import is_auth_failure
from loglantern.operators.sampling import DEFAULT_SEED, with_held_out
from loglantern.operators.skew import join_lookup
from loglantern.operators.sliding import with_trailing_distinct, with_trailing_sums
from loglantern.plans.scratch import materialize, materialized
from loglantern.sources.tables import local_table, replace_output

LOOKBACK_WINDOW = timedelta(minutes=10)
COUNT_FEATURES = ("requests", "denied", "not_found", "users", "endpoints")

Weights = Mapping[str, float]

_MODEL_SCHEMA = "feature string, weight double"
# Clip scores to this magnitude so that probabilities never round to 0 or 1.
_MAX_ABS_SCORE = 30.0


def compute_behaviour_features(logs: DataFrame) -> DataFrame:
    """Return each request's `log_id`, `label` and per-IP `COUNT_FEATURES` over the trailing `LOOKBACK_WINDOW`.

    The window start is exclusive; the request itself and others with the same timestamp are included. `denied` counts
    statuses 401 and 403, `not_found` counts 404, and `users` and `endpoints` count distinct non-null values.
    Requests with a null IP address or timestamp are dropped.
    """
    partition_keys = ["ip_address"]
    ip_time_keys = ["ip_address", "logged_at"]
    logs = with_label(logs).dropna(subset=ip_time_keys)
    conditions = {
        "requests": F.lit(True),
        "denied": is_auth_failure(),
        "not_found": F.col("status_code") == "404",
    }
    counts = logs.groupBy(*ip_time_keys).agg(
        *[F.count_if(cond).alias(f"own_{name}") for name, cond in conditions.items()]
    )
    counts = with_trailing_sums(
        counts,
        partition_keys,
        "logged_at",
        LOOKBACK_WINDOW,
        {name: f"own_{name}" for name in conditions},
    )
    distinct_cols = {"users": "user_name", "endpoints": "endpoint"}
    counts = with_trailing_distinct(
        counts.select(*ip_time_keys, *conditions),
        logs,
        partition_keys,
        "logged_at",
        LOOKBACK_WINDOW,
        distinct_cols,
    )
    requests = join_lookup(
        logs.select("log_id", "label", *ip_time_keys),
        materialize(counts, "moments"),
        ip_time_keys,
        "log_id",
    )
    return requests.select("log_id", "label", *COUNT_FEATURES)


def fit_detector(features: DataFrame) -> Weights:
    """Fit a logistic regression on `ln(1 + count)`, minimising total log loss plus an L2 penalty of `0.5 * ||w||^2`.

    Requests with identical features and label are aggregated into one weighted example. Raises if a class is missing.
    """
    with materialized(
        features.groupBy("label", *COUNT_FEATURES).count(), "behaviour-examples"
    ) as examples:
        class_counts = require_both_classes(
            dict(examples.groupBy("label").sum("count").collect())
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=1 / sum(class_counts), standardization=False
        )
        model = estimator.fit(
            examples.withColumn(
                "features", array_to_vector(F.array(*map(F.log1p, COUNT_FEATURES)))
            )
        )
    return {
        INTERCEPT_TERM: model.intercept,
        **dict(zip(COUNT_FEATURES, model.coefficients.toArray().tolist())),
    }


def score_behaviour(features: DataFrame, weights: Weights) -> DataFrame:
    """Add the positive-class `probability` (strictly between 0 and 1) and the `flagged` prediction."""
    score = sum(
        (F.log1p(name) * weights[name] for name in COUNT_FEATURES),
        F.lit(weights[INTERCEPT_TERM]),
    )
    clipped_score = F.greatest(
        F.least(score, F.lit(_MAX_ABS_SCORE)), F.lit(-_MAX_ABS_SCORE)
    )
    return features.withColumns(
        {"probability": 1 / (1 + F.exp(-clipped_score)), "flagged": score > 0}
    )


def load_detector(spark: SparkSession, model_dir: str) -> Weights:
    """Load the weights saved by `train_detector`."""
    expected_features = {INTERCEPT_TERM, *COUNT_FEATURES}
    weights = dict(
        spark.read.schema(_MODEL_SCHEMA)
        .parquet(model_dir)
        .take(len(expected_features) + 1)
    )
    if weights.keys() != expected_features:
        raise InputError(f"The table at {model_dir} is not a behaviour detector.")
    return weights


def train_detector(
    logs: DataFrame, model_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train on a stratified 80/20 split, save the weights, and return all scored requests with a `held_out` flag."""
    features = with_held_out(
        materialize(compute_behaviour_features(logs), "behaviour"), "label", seed=seed
    )
    weights = fit_detector(features.filter(~F.col("held_out")))
    replace_output(
        local_table(logs.sparkSession, weights.items(), _MODEL_SCHEMA).coalesce(1),
        model_dir,
    )
    return score_behaviour(features, weights)
