"""Training, scoring and model reporting queries over the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.classifier import (
    behaviour,
    blocking,
    evaluation,
    jobs,
    monitoring,
    scoring,
    validation,
)
from loglantern.classifier.model import load_deployed_model, load_model, save_model
from loglantern.classifier.training import TrainingRun
from loglantern.features import audits
from loglantern.features.text import text_settings, with_label
from loglantern.operators.sampling import sample_rows, with_held_out
from loglantern.plans.scratch import materialize, new_scratch_path
from loglantern.schema import ATTACK_FIELDS
from loglantern.sources.tables import read_table, request_logs, table_path

# Cap iterations to bound the run time of routine training jobs, at the cost of slightly looser convergence.
_DEFAULT_MAX_ITERATIONS = 600

log = logging.getLogger(__name__)


def _log_table_path(data_dir: str) -> str:
    return table_path(data_dir, "request_logs")


def _score_with_deployed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_logs(
        request_logs(spark, data_dir), load_deployed_model(spark, data_dir)
    )


def _select_split_predictions(scored: DataFrame) -> DataFrame:
    return scored.select(
        "log_id",
        "label",
        "held_out",
        "probability",
        F.col("flagged").cast("int").alias("prediction"),
    )


def _log_holdout_metrics(scored: DataFrame) -> None:
    for row in evaluation.classification_report(scored.filter("held_out")).collect():
        log.info("Hold-out %s: precision %.4f, recall %.4f, F1 %.4f, support %d", *row)


def _score_and_log_metrics(run: TrainingRun, *extra_cols: str) -> DataFrame:
    scored = scoring.score_logs(run.logs, run.model)
    scored = materialize(
        scored.select(
            "log_id", *extra_cols, "label", "held_out", "probability", "flagged"
        ),
        "scores",
    )
    _log_holdout_metrics(scored)
    return scored


def sample_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of 200 requests."""
    logs = request_logs(spark, data_dir)
    return sample_rows(logs, jobs.DASHBOARD_SAMPLE_SIZE, logs.count())


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to train or test using a reproducible, exactly stratified 80/20 split."""
    split = with_held_out(with_label(request_logs(spark, data_dir)), "label")
    return split.select(
        "log_id",
        "label",
        F.when(F.col("held_out"), "test").otherwise("train").alias("split"),
    )


def train_log_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, and report its metrics on the 20% holdout set."""
    model_dir = new_scratch_path(spark, "model")
    settings = text_settings(spark, data_dir)
    run = jobs.train(
        spark,
        _log_table_path(data_dir),
        model_dir,
        settings,
        max_iterations=_DEFAULT_MAX_ITERATIONS,
    )
    return run.hold_out_report()


def train_reload_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then reload it and score all requests."""
    model_dir = new_scratch_path(spark, "model")
    run = jobs.train(
        spark, _log_table_path(data_dir), model_dir, text_settings(spark, data_dir)
    )
    return _select_split_predictions(
        scoring.score_logs(run.logs, load_model(spark, model_dir))
    )


def train_without_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without attack fields or holdout rows to prevent data leakage, then score all requests."""
    settings = text_settings(spark, data_dir, ATTACK_FIELDS)
    run = jobs.train(
        spark,
        _log_table_path(data_dir),
        new_scratch_path(spark, "model"),
        settings,
        vocabulary_from_all=False,
    )
    return _select_split_predictions(_score_and_log_metrics(run))


def classifier_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the final model on all logs, and return each term's IDF and weight."""
    model_dir = new_scratch_path(spark, "model")
    settings = text_settings(spark, data_dir)
    return jobs.train_final(
        spark,
        _log_table_path(data_dir),
        model_dir,
        settings,
        max_iterations=_DEFAULT_MAX_ITERATIONS,
    )


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a final model without attack fields, and return each term's IDF and weight."""
    settings = text_settings(spark, data_dir, ATTACK_FIELDS)
    return jobs.train_final(
        spark, _log_table_path(data_dir), new_scratch_path(spark, "model"), settings
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the deployed model as one self-contained file, then reload it and score all requests."""
    model_dir = new_scratch_path(spark, "model")
    save_model(spark, load_deployed_model(spark, data_dir), model_dir)
    scored = scoring.score_logs(
        request_logs(spark, data_dir), load_model(spark, model_dir)
    )
    return scored.select("log_id", "score", "probability", "flagged")


def tune_regularisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four regularisation strengths by three-fold cross-validation, without attack fields."""
    return validation.tune_regularisation(
        request_logs(spark, data_dir), text_settings(spark, data_dir, ATTACK_FIELDS)
    )


def backtest_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each week with a model trained on the preceding weeks, without attack fields."""
    return validation.backtest_by_week(
        request_logs(spark, data_dir), text_settings(spark, data_dir, ATTACK_FIELDS)
    )


def train_behaviour_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a detector on per-IP activity over a trailing ten-minute window, and score all requests."""
    scored = behaviour.train_detector(
        request_logs(spark, data_dir), new_scratch_path(spark, "detector")
    )
    _log_holdout_metrics(scored)
    return scored.drop("flagged")


def score_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's score, probability and prediction for each request."""
    return _score_with_deployed_model(spark, data_dir).select(
        "log_id", "score", "probability", "flagged"
    )


def score_all_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deployed model's prediction table for all requests."""
    output_path = new_scratch_path(spark, "predictions")
    return jobs.score_all(
        spark,
        _log_table_path(data_dir),
        load_deployed_model(spark, data_dir),
        output_path,
    )


def with_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true and predicted class names for each request."""
    return scoring.with_class_names(_score_with_deployed_model(spark, data_dir)).select(
        "log_id", "true_label", "predicted_label"
    )


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's timestamp, IP address, method, path and status with its true and predicted class."""
    return scoring.prediction_table(_score_with_deployed_model(spark, data_dir))


def dashboard_sample_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 200 random requests with their true and predicted class for the dashboard's detection section."""
    return jobs.score_dashboard_sample(
        spark, _log_table_path(data_dir), load_deployed_model(spark, data_dir)
    ).table()


def batch_scoring_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke test the deployed model by comparing predicted and actual counts on 1,000 random requests."""
    return jobs.score_sample(
        spark, _log_table_path(data_dir), load_deployed_model(spark, data_dir)
    ).summary()


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 rows of the smoke test sample for manual inspection."""
    return jobs.score_sample(
        spark, _log_table_path(data_dir), load_deployed_model(spark, data_dir)
    ).preview()


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of predicted and actual counts over all requests."""
    return evaluation.prediction_summary(_score_with_deployed_model(spark, data_dir))


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and actually suspicious requests per predicted class."""
    return evaluation.prediction_distribution(
        _score_with_deployed_model(spark, data_dir)
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's precision, recall, F1 and accuracy over all requests."""
    return evaluation.classification_report(_score_with_deployed_model(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's confusion matrix and metrics at each threshold, for tuning alerts."""
    return evaluation.threshold_sweep(_score_with_deployed_model(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed model's predicted probabilities with observed suspicious rates."""
    return evaluation.calibration(_score_with_deployed_model(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's threshold-independent metrics: ROC AUC, average precision and log loss."""
    return evaluation.ranking_quality(_score_with_deployed_model(spark, data_dir))


def flag_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing terms for each flagged request."""
    return scoring.explain_flags(
        request_logs(spark, data_dir), load_deployed_model(spark, data_dir)
    )


def daily_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's daily alert volume, precision, recall and out-of-vocabulary rate."""
    return monitoring.daily_monitor(
        request_logs(spark, data_dir), load_deployed_model(spark, data_dir)
    )


def top_flagged_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most flagged IP addresses per day as candidates for blocking."""
    watchlist = read_table(spark, data_dir, "ip_watchlist")
    return monitoring.top_flagged_addresses(
        request_logs(spark, data_dir), load_deployed_model(spark, data_dir), watchlist
    )


def blocking_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate one-hour IP blocks after alerts, and report the requests blocked and users affected."""
    return blocking.blocking_impact(_score_with_deployed_model(spark, data_dir))


def recall_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's recall per attack pattern, with and without the attack fields."""
    return monitoring.recall_by_pattern(
        request_logs(spark, data_dir), load_deployed_model(spark, data_dir)
    )


def scoring_text_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prediction changes when records are serialized with sorted keys and explicit nulls."""
    return monitoring.text_skew(
        request_logs(spark, data_dir), load_deployed_model(spark, data_dir)
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed model with a retrained candidate on the holdout set, to help decide on promotion."""
    settings = text_settings(spark, data_dir, ATTACK_FIELDS)
    run = jobs.train(
        spark,
        _log_table_path(data_dir),
        new_scratch_path(spark, "model"),
        settings,
        vocabulary_from_all=False,
    )
    models = {"deployed": load_deployed_model(spark, data_dir), "retrained": run.model}
    return monitoring.compare_models(run.logs.filter("held_out"), models)


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed vocabulary with one fitted on the current logs, to help decide when to retrain."""
    return audits.vocabulary_drift(
        request_logs(spark, data_dir), load_deployed_model(spark, data_dir).vocabulary
    )
