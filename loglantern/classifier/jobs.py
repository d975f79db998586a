"""End-to-end classifier training and scoring jobs. `source` is the path of a Parquet table or JSON Lines directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.classifier.evaluation import prediction_distribution, prediction_summary
from loglantern.classifier.model import LinearModel, save_model
from loglantern.classifier.scoring import DISPLAY_FIELDS, prediction_table, score_logs
from loglantern.classifier.training import TrainingRun, fit_logs, train_with_hold_out
from loglantern.errors import InputError
from loglantern.features.text import TextSettings
from loglantern.operators.sampling import DEFAULT_SEED, sample_rows
from loglantern.plans.scratch import materialize
from loglantern.sources.raw_records import open_records
from loglantern.sources.tables import replace_output

DASHBOARD_SAMPLE_SIZE = 200
DASHBOARD_SAMPLE_LIMITS = (50, 2_000)
CHECK_SAMPLE_SIZE = 1_000
PREVIEW_ROWS = 20


def train(
    spark: SparkSession,
    source: str,
    model_dir: str,
    settings: TextSettings,
    vocabulary_from_all: bool = True,
    c: float = 1.0,
    max_iterations: int | None = None,
) -> TrainingRun:
    """Train on a stratified 80/20 split and save the model, overwriting any existing one."""
    logs = open_records(spark, source, strict=True)
    run = train_with_hold_out(
        logs, settings, vocabulary_from_all, c, max_iterations=max_iterations
    )
    save_model(spark, run.model, model_dir)
    return run


def train_final(
    spark: SparkSession,
    source: str,
    model_dir: str,
    settings: TextSettings,
    c: float = 1.0,
    max_iterations: int | None = None,
) -> DataFrame:
    """Train on all records, save the model for deployment, and return its term table."""
    model = fit_logs(
        open_records(spark, source, strict=True),
        settings,
        c,
        max_iterations=max_iterations,
    )
    return save_model(spark, model, model_dir)


def score_all(
    spark: SparkSession, source: str, model: LinearModel, output_path: str
) -> DataFrame:
    """Score all requests, overwrite `output_path` with the predictions, and return them."""
    predictions = prediction_table(
        score_logs(open_records(spark, source), model), "probability"
    )
    return replace_output(predictions, output_path, optional=DISPLAY_FIELDS)


@dataclass(frozen=True)
class ScoredSample:
    """A materialized, scored sample drawn from `total_logs` requests; its methods do not rescan the logs."""

    total_logs: int
    scored: DataFrame

    def table(self) -> DataFrame:
        """Return each sampled request with its true and predicted class."""
        return prediction_table(self.scored)

    def preview(self, num_rows: int = PREVIEW_ROWS) -> DataFrame:
        """Return up to `num_rows` predictions, ordered by hash to draw from across the sample."""
        return self.table().orderBy(F.hash("log_id"), "log_id").limit(num_rows)

    def summary(self) -> DataFrame:
        """Return one row comparing predicted and actual counts."""
        counts = prediction_summary(self.scored).withColumnRenamed("records", "sampled")
        return counts.select(
            F.lit(self.total_logs).cast("bigint").alias("total_logs"), *counts.columns
        )

    def distribution(self) -> DataFrame:
        """Count the sampled requests per predicted class."""
        return prediction_distribution(self.scored)


def score_sample(
    spark: SparkSession,
    source: str,
    model: LinearModel,
    size: int = CHECK_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> ScoredSample:
    """Score a uniform sample of requests as a smoke test for the model."""
    if size < 1:
        raise InputError(f"A sample needs at least one row, not {size}.")
    logs = open_records(spark, source)
    total = logs.count()
    if not total:
        raise InputError(f"There are no log records in {source}.")
    return ScoredSample(
        total,
        materialize(
            score_logs(sample_rows(logs, size, total, seed), model), "scored-sample"
        ),
    )


def validate_dashboard_sample_size(size: int) -> None:
    """Raise `InputError` if `size` is outside the dashboard's display limits."""
    min_size, max_size = DASHBOARD_SAMPLE_LIMITS
    if not min_size <= size <= max_size:
        raise InputError(
            f"The dashboard shows samples of {min_size} to {max_size:,} requests, not {size:,}."
        )


def score_dashboard_sample(
    spark: SparkSession,
    source: str,
    model: LinearModel,
    size: int = DASHBOARD_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> ScoredSample:
    """Score a sample small enough to display in full in the dashboard's detection section."""
    validate_dashboard_sample_size(size)
    return score_sample(spark, source, model, size, seed)
