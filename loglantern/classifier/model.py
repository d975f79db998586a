"""The linear model and helpers to save and load it as a table."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from loglantern.errors import InputError
from loglantern.features.term_matrix import TfidfMatrix
from loglantern.features.vocabulary import Vocabulary, read_term_table, write_term_table
from loglantern.schema import TABLE_SCHEMAS
from loglantern.sources.tables import local_table, read_table, table_path

INTERCEPT_TERM = "(intercept)"


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear classifier with one weight per vocabulary term and an intercept. Positive scores predict `suspicious`."""

    vocabulary: Vocabulary
    weights: np.ndarray
    intercept: float

    def scores(self, matrix: TfidfMatrix) -> np.ndarray:
        """Compute the score for each row of a batch's feature matrix."""
        return (
            matrix.row_sums(matrix.values * self.weights[matrix.columns])
            + self.intercept
        )

    def rows(self) -> list[tuple[str, float, float]]:
        """Return the model as `(term, idf, weight)` rows, with the intercept first."""
        term_rows = zip(
            self.vocabulary.terms.to_pylist(),
            self.vocabulary.idf.tolist(),
            self.weights.tolist(),
        )
        return [(INTERCEPT_TERM, 0.0, float(self.intercept)), *term_rows]


def save_model(spark: SparkSession, model: LinearModel, model_dir: str) -> DataFrame:
    """Save a model's text settings, terms and weights to a single file, overwriting any existing model."""
    term_table = local_table(spark, model.rows(), TABLE_SCHEMAS["model_terms"])
    return write_term_table(term_table, model.vocabulary.settings, model_dir)


def load_model(
    spark: SparkSession, path: str, stop_words: DataFrame | None = None
) -> LinearModel:
    """Load a saved model, or any `(term, idf, weight)` table together with its `stop_words`."""
    rows, settings = read_term_table(spark, path, stop_words)
    if rows and "weight" not in rows[0]:
        raise InputError(
            f"The table at {path} is a vocabulary, not a model: it has no weights."
        )
    vocabulary = Vocabulary.of(
        settings, {row.term: row.idf for row in rows if row.term != INTERCEPT_TERM}
    )
    return build_linear_model(vocabulary, {row.term: row.weight for row in rows})


def load_deployed_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the deployed model from the `model_terms` and `stop_words` tables in `data_dir`."""
    return load_model(
        spark,
        table_path(data_dir, "model_terms"),
        read_table(spark, data_dir, "stop_words"),
    )


def build_linear_model(
    vocabulary: Vocabulary, weight_by_term: dict[str, float]
) -> LinearModel:
    """Build a model from a vocabulary and per-term weights. The intercept defaults to 0."""
    weights = np.array(
        [weight_by_term[term] for term in vocabulary.terms.to_pylist()], float
    )
    return LinearModel(vocabulary, weights, weight_by_term.get(INTERCEPT_TERM, 0.0))
