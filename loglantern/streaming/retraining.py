"""Streaming inference with background retraining on incoming labelled requests."""

from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.classifier.model import LinearModel, load_model, save_model
from loglantern.classifier.scoring import score_logs
from loglantern.classifier.training import fit_logs
from loglantern.functions.measures import record_count, suspicious_count
from loglantern.schema import TABLE_SCHEMAS
from loglantern.sources.keyed_table import KeyedTable
from loglantern.sources.tables import local_table
from loglantern.streaming.job import UpsertJob


class ModelRefresh(UpsertJob):
    """Scores each micro-batch with the latest model before training on it, to prevent label leakage.

    Version 0 is the `deployed` model. Whenever there are new labelled requests and no fit is running, a new
    version is trained on all labelled requests, warm-started from the previous retrained version, if any.
    Training runs in a background thread, and the stream keeps scoring with the old version until the new one
    is saved under `models` and registered in `releases`. Requests that arrive during training are covered by
    a single follow-up fit. A fit interrupted by a shutdown is retried with the next batch.
    """

    def __init__(self, spark: SparkSession, folder: str, deployed: LinearModel):
        super().__init__(spark, folder)
        self.deployed = deployed
        self.requests = KeyedTable(
            spark, f"{folder}/requests", TABLE_SCHEMAS["request_logs"]
        )
        self.releases = KeyedTable(
            spark, f"{folder}/releases", "model_version int, trained_on bigint"
        )
        self.predictions = KeyedTable(
            spark,
            f"{folder}/predictions",
            "log_id bigint, model_version int, trained_on bigint, label int, probability double, prediction int",
        )
        self._trainer = ThreadPoolExecutor(max_workers=1)
        self._refit: Future | None = None
        self._last_batch = -1

    def model_folder(self, version: int) -> str:
        """Return the storage path for a retrained model version."""
        return f"{self.folder}/models/version-{version}"

    def changes(self, source_df: DataFrame) -> DataFrame:
        return source_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        requests_df = self.requests.upsert(batch_id, batch_df)
        version, training_count = self._newest_release(before=batch_id)
        model = self._model(version)
        prediction_cols = {
            "model_version": F.lit(version),
            "trained_on": F.lit(training_count).cast("bigint"),
            "prediction": F.col("flagged").cast("int"),
        }
        self.predictions.upsert(
            batch_id, score_logs(requests_df, model).withColumns(prediction_cols)
        )
        self._last_batch = batch_id
        if self._refit is not None and self._refit.done():
            self.await_refit()
        # A fit that is still queued will include this batch, so there is no need to submit another.
        if self._refit is None or self._refit.running() or self._refit.done():
            self._refit = self._trainer.submit(self._retrain_if_due)

    def read(self) -> DataFrame:
        return self.predictions.read()

    def catch_up(
        self, source_df: DataFrame, partitions: int | None = None
    ) -> DataFrame:
        try:
            return super().catch_up(source_df, partitions)
        finally:
            self.await_refit()

    def await_refit(self) -> None:
        """Wait for the latest fit to finish and re-raise its exception if it failed."""
        if self._refit is not None:
            self._refit.result()

    def _newest_release(self, before: int | None = None) -> tuple[int, int]:
        return self.releases.read(before).orderBy(F.desc("model_version")).first() or (
            0,
            0,
        )

    def _model(self, version: int) -> LinearModel:
        return (
            load_model(self.spark, self.model_folder(version))
            if version
            else self.deployed
        )

    def _retrain_if_due(self) -> None:
        batch_id = self._last_batch
        version, training_count = self._newest_release()
        labelled_df = self.requests.read(batch_id + 1).filter(
            F.col("label").isNotNull()
        )
        labelled_count, positive_count = labelled_df.agg(
            record_count(), suspicious_count()
        ).first()
        if 0 < positive_count < labelled_count and labelled_count > training_count:
            initial_model = self._model(version) if version else None
            model = fit_logs(
                labelled_df, self.deployed.vocabulary.settings, start=initial_model
            )
            save_model(self.spark, model, self.model_folder(version + 1))
            self.releases.upsert(
                batch_id,
                local_table(
                    self.spark, [(version + 1, labelled_count)], self.releases.schema
                ),
            )
