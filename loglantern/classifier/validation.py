"""Evaluate the training pipeline with k-fold cross-validation and weekly backtesting.

Each trial fits its own vocabulary and model, but the logs are tokenized only once. The tokens are reused
to count terms per part (a fold or a week) and to build the examples for each group of trials.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.classifier.examples import Examples, Probe, Subset
from loglantern.classifier.regression import Fit, run_fits
from loglantern.classifier.training import require_both_classes
from loglantern.features.text import TextSettings, with_label, with_text
from loglantern.features.tokenized import tokenized
from loglantern.features.vocabulary import Vocabulary, choose_vocabulary, count_terms
from loglantern.functions.measures import sums
from loglantern.functions.times import SLOT_ORIGIN, WEEK, slot_number
from loglantern.plans.scratch import materialized
from loglantern.plans.sizing import collect_bounded
from loglantern.sources.tables import local_table

C_GRID = (0.01, 0.1, 1.0, 10.0)
NUM_FOLDS = 3

# A group's examples are cached together, so the cache holds at most this many copies of the logs.
TRIALS_PER_GROUP = 6
_MAX_PARTS = 10_000


@dataclass(frozen=True)
class Trial:
    """A train/test split of the logs. `class_sizes` holds the training record count for each class."""

    train_parts: tuple[int, ...]
    test_part: int
    class_sizes: tuple[int, int]


@dataclass(frozen=True)
class TrialResult:
    """Test metrics for one trial and `c`: total `loss`, and `excess` (summed probabilities minus actual positives)."""

    trial: Trial
    c: float
    loss: float
    excess: float


class _TrialRun(NamedTuple):
    trial: Trial
    c: float
    fit: Fit
    test_subset: int


def _fit_trial_vocabularies(
    corpus: DataFrame, part: Column, settings: TextSettings, trials: Sequence[Trial]
) -> list[Vocabulary]:
    vocabularies = []
    with materialized(
        count_terms(corpus, settings, part), "term-counts"
    ) as term_counts:
        for trial in trials:
            train_counts = term_counts.filter(F.col("part").isin(*trial.train_parts))
            totals = train_counts.groupBy("term").agg(*sums("total_count", "doc_count"))
            vocabularies.append(
                choose_vocabulary(totals, sum(trial.class_sizes), settings)
            )
    return vocabularies


def _count_labels_per_part(
    labelled_logs: DataFrame, part: Column
) -> dict[int, Counter]:
    counts = defaultdict(Counter)
    for part_id, label, count in collect_bounded(
        labelled_logs.groupBy(part, "label").count(), 2 * _MAX_PARTS, "parts"
    ):
        counts[part_id][label] = count
    return counts


def run_trials(
    labelled_logs: DataFrame,
    part: Column,
    settings: TextSettings,
    trials: Sequence[Trial],
    strengths: Sequence[float],
) -> Iterator[TrialResult]:
    """For each trial, fit a vocabulary and one model per `c` in `strengths`, and yield the test metrics.

    Each group of trials warm-starts from the last model of the previous group.
    """
    if not trials:
        return
    with tokenized(
        with_text(labelled_logs, settings.excluded_fields), settings.stop_words, part
    ) as tokens:
        yield from _evaluate_trials(tokens, F.col("part"), settings, trials, strengths)


def _evaluate_trials(
    corpus: DataFrame,
    part: Column,
    settings: TextSettings,
    trials: Sequence[Trial],
    strengths: Sequence[float],
) -> Iterator[TrialResult]:
    vocabularies = _fit_trial_vocabularies(corpus, part, settings, trials)
    previous_model = None
    for group in batched(zip(trials, vocabularies), TRIALS_PER_GROUP):
        subsets, runs = [], []
        for trial, vocabulary in group:
            train_idx = len(subsets)
            test_idx = len(subsets) + 1
            subsets += [
                Subset(vocabulary, trial.train_parts),
                Subset(vocabulary, (trial.test_part,)),
            ]
            for c in strengths:
                runs.append(
                    _TrialRun(
                        trial,
                        c,
                        Fit(train_idx, len(vocabulary.terms), trial.class_sizes, c),
                        test_idx,
                    )
                )
                if previous_model:
                    runs[-1].fit.start_from(previous_model, vocabulary)
        with Examples(corpus, subsets, part) as examples:
            run_fits(examples, [run.fit for run in runs])
            test_results = examples.sums(
                [Probe(run.test_subset, run.fit.coefficients) for run in runs]
            )
        previous_model = runs[-1].fit.model(vocabulary)
        for run, result in zip(runs, test_results):
            # The intercept's gradient is sum(probability - label).
            yield TrialResult(
                run.trial, run.c, result.loss, float(result.gradient[0, 0])
            )


def tune_regularisation(
    logs: DataFrame,
    settings: TextSettings,
    strengths: Sequence[float] = C_GRID,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Return the cross-validated log loss per `c`. `best` flags the lowest loss, with ties broken by smallest `c`."""
    labelled_logs = with_label(logs)
    fold_col = F.pmod("log_id", F.lit(folds))
    label_counts = _count_labels_per_part(labelled_logs, fold_col)
    trials = []
    for test_fold in range(folds):
        train_folds = tuple(fold for fold in range(folds) if fold != test_fold)
        train_counts = sum((label_counts[fold] for fold in train_folds), Counter())
        trials.append(
            Trial(
                train_folds,
                test_fold,
                require_both_classes(
                    train_counts, f"the input without fold {test_fold}"
                ),
            )
        )

    results = list(run_trials(labelled_logs, fold_col, settings, trials, strengths))
    num_records = sum(counts.total() for counts in label_counts.values())
    losses = {
        c: sum(result.loss for result in results if result.c == c) / num_records
        for c in sorted(strengths)
    }
    best_c = min(losses, key=losses.get)
    rows = [(c, num_records, loss, c == best_c) for c, loss in losses.items()]
    return local_table(
        logs.sparkSession,
        rows,
        "c double, records bigint, log_loss double, best boolean",
    )


def backtest_by_week(
    logs: DataFrame, settings: TextSettings, c: float = 1.0
) -> DataFrame:
    """Backtest weekly retraining by evaluating each week with a model trained on all previous weeks.

    Weeks start on Monday. A week is omitted if its training data does not contain both classes.
    """
    labelled_logs = with_label(logs.filter(F.col("logged_at").isNotNull()))
    week_col = slot_number(WEEK)
    label_counts = _count_labels_per_part(labelled_logs, week_col)
    weeks = sorted(label_counts)
    train_counts = Counter()
    trials = []
    for i, test_week in enumerate(weeks):
        if train_counts[0] and train_counts[1]:
            trials.append(
                Trial(tuple(weeks[:i]), test_week, require_both_classes(train_counts))
            )
        train_counts += label_counts[test_week]

    rows = []
    for result in run_trials(labelled_logs, week_col, settings, trials, [c]):
        trial = result.trial
        week_start = (SLOT_ORIGIN + trial.test_part * WEEK).date()
        test_counts = label_counts[trial.test_part]
        counts = sum(trial.class_sizes), test_counts.total(), test_counts[1]
        rows.append(
            (
                week_start,
                *counts,
                test_counts[1] + result.excess,
                result.loss / test_counts.total(),
            )
        )
    schema = (
        "week_start date, train_records bigint, test_records bigint, suspicious bigint, "
        "expected_suspicious double, log_loss double"
    )
    return local_table(logs.sparkSession, rows, schema)
