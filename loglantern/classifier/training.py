"""Train the classifier on all logs or with a train/test split."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.classifier.evaluation import classification_report
from loglantern.classifier.examples import Examples, Subset
from loglantern.classifier.model import LinearModel
from loglantern.classifier.regression import Fit, run_fits
from loglantern.classifier.scoring import score_logs
from loglantern.errors import InputError
from loglantern.features.text import TextSettings, with_label, with_text
from loglantern.features.tokenized import tokenized
from loglantern.features.vocabulary import Vocabulary, fit_vocabulary_from_tokens
from loglantern.operators.sampling import DEFAULT_SEED, TEST_FRACTION, with_held_out

log = logging.getLogger(__name__)


def require_both_classes(
    label_counts: Mapping[int, int], input_name: str = "the training input"
) -> tuple[int, int]:
    """Return the (normal, suspicious) record counts. Raise `InputError` if either is zero."""
    sizes = label_counts.get(0, 0), label_counts.get(1, 0)
    if not any(sizes):
        raise InputError(f"Cannot train: {input_name} has no records.")
    if not all(sizes):
        raise InputError(
            f"Cannot train: {input_name} has only one class ({sizes[0]:,} normal, {sizes[1]:,} suspicious)."
        )
    return sizes


def _count_by_class(labelled_logs: DataFrame) -> tuple[int, int]:
    return require_both_classes(dict(labelled_logs.groupBy("label").count().collect()))


def _fit(
    corpus: DataFrame,
    vocabulary: Vocabulary,
    class_sizes: Sequence[int],
    c: float,
    max_iterations: int | None = None,
    start: LinearModel | None = None,
) -> LinearModel:
    fit = Fit(0, len(vocabulary.terms), class_sizes, c)
    if start:
        fit.start_from(start, vocabulary)
    with Examples(corpus, [Subset(vocabulary)]) as examples:
        run_fits(examples, [fit], max_iterations)
    return fit.model(vocabulary)


def fit_corpus(
    corpus: DataFrame, settings: TextSettings, c: float = 1.0, **search
) -> LinearModel:
    """Fit a vocabulary and model on a DataFrame with `text` and `label` columns.

    The optimizer runs to convergence unless capped by `max_iterations`. Pass a model as `start` to warm-start it.
    """
    corpus = with_label(corpus)
    class_sizes = _count_by_class(corpus)
    with tokenized(corpus, settings.stop_words) as tokens:
        return _fit(
            tokens,
            fit_vocabulary_from_tokens(tokens, sum(class_sizes), settings),
            class_sizes,
            c,
            **search,
        )


def fit_logs(
    logs: DataFrame, settings: TextSettings, c: float = 1.0, **search
) -> LinearModel:
    """Fit a vocabulary and model on all the given logs. See `fit_corpus` for options."""
    return fit_corpus(with_text(logs, settings.excluded_fields), settings, c, **search)


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model, the input logs with their `held_out` flag, and the input record count."""

    model: LinearModel
    logs: DataFrame
    records: int

    def hold_out_report(self) -> DataFrame:
        """Return precision, recall, F1 and support on the holdout set."""
        return classification_report(
            score_logs(self.logs.filter("held_out"), self.model)
        )


def train_with_hold_out(
    logs: DataFrame,
    settings: TextSettings,
    vocabulary_from_all: bool = True,
    c: float = 1.0,
    seed: int = DEFAULT_SEED,
    max_iterations: int | None = None,
) -> TrainingRun:
    """Train a model using a stratified 80/20 train/test split.

    With `vocabulary_from_all`, the vocabulary and IDF weights are also fitted on the holdout rows.
    This leakage makes the holdout metrics slightly optimistic.
    """
    logs = with_label(logs)
    class_sizes = _count_by_class(logs)
    log.info("Loaded %d records.", sum(class_sizes))
    split = with_held_out(logs, "label", seed=seed)
    corpus = with_text(
        split if vocabulary_from_all else split.filter(~F.col("held_out")),
        settings.excluded_fields,
    )
    train_class_sizes = [size - round(size * TEST_FRACTION) for size in class_sizes]
    num_docs = sum(class_sizes if vocabulary_from_all else train_class_sizes)
    with tokenized(corpus, settings.stop_words, part=F.col("held_out")) as tokens:
        vocabulary = fit_vocabulary_from_tokens(tokens, num_docs, settings)
        model = _fit(
            tokens.filter(F.col("part") == 0),
            vocabulary,
            train_class_sizes,
            c,
            max_iterations,
        )
    return TrainingRun(model, split, sum(class_sizes))
