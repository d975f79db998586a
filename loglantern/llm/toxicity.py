"""Detect toxic passages as maximum-scoring segments of token log-odds.

Labels are document-level only. Training selects cues, the words and stems that are far more frequent in
toxic documents, and estimates their log-odds under a Dirichlet prior. All other tokens get a small negative
score. A linear scan finds all maximal segments (Ruzzo and Tompa, 1999). The top segment scores of a clean
text follow a length-dependent extreme-value distribution (Karlin and Altschul, 1990), so each passage
contributes its excess over that baseline, and Platt scaling converts the sum into a probability.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.llm.frames import Batches, sanitized_text
from loglantern.llm.words import (
    Words,
    slice_batches,
    lengths_to_offsets,
    plain_words,
    count_words,
)
from loglantern.operators.skew import join_lookup
from loglantern.plans.scratch import (
    scratch_folder,
    write_with_metrics,
    write_and_reload,
)
from loglantern.plans.sizing import collect_bounded, ensure_parallelism

TOXICITY_THRESHOLD = 0.7

# A cue is either a word prefix with one of these byte lengths, or a whole word with a trailing space.
_STEM_LENGTHS = range(3, 11)
_MAX_CUES = 1_000_000
# Occurrences in toxic texts are deduplicated by the words that follow, so duplicate texts do not inflate counts.
_CONTEXT_WORDS = 5
_CALIBRATION_STEP = 0.01

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)
_SCHEMA = (
    "doc_id long, score double, evidence double, "
    "passages array<struct<start: long, end: long, log_odds: double, e_value: double>>"
)


class _Candidate(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    lower_start: int


def find_maximal_segments(
    token_scores: Iterable[tuple[int, float]], penalty: float
) -> list[tuple[int, int, float]]:
    """Return `(first, last, score)` for every maximal segment, in linear time.

    `token_scores` holds `(position, score)` for the positive tokens, in order; all other tokens score `-penalty`.
    """
    stack, total, previous_position = [], 0.0, -1
    for position, token_score in token_scores:
        total -= penalty * (position - previous_position - 1)
        first = position
        total_before = total
        previous_position = position
        total += token_score
        stack_index = len(stack) - 1
        while True:
            while stack_index >= 0 and stack[stack_index].total_before >= total_before:
                stack_index = stack[stack_index].lower_start
            if stack_index < 0 or stack[stack_index].total_after >= total:
                break
            predecessor = stack[stack_index]
            del stack[stack_index:]
            first = predecessor.first
            total_before = predecessor.total_before
            stack_index = predecessor.lower_start
        stack.append(_Candidate(first, position, total_before, total, stack_index))
    return [
        (segment.first, segment.last, segment.total_after - segment.total_before)
        for segment in stack
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: cues (most significant first), their log-odds, a non-cue penalty and a calibration curve."""

    cues: list[bytes]
    log_odds: list[float]
    penalty: float
    slope: float = 0.0
    intercept: float = -math.inf

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, score, evidence, passages)` per row, scoring each full text independently with no shuffle.

        `score` is the probability that the text is toxic. `passages` lists the significant segments, with
        end-exclusive code point offsets. `e_value` is the expected number of passages scoring at least as high
        in a clean text of the same length, and is always below 1.

        Null or empty texts get no passages and the lowest score. IDs are passed through, including nulls and
        duplicates. Other columns are ignored, and empty input returns an empty DataFrame.
        """
        return ensure_parallelism(
            docs.select(F.col("doc_id").cast("long"), sanitized_text())
        ).mapInArrow(self.score_batches, _SCHEMA)

    def _cued_words(
        self, words: Words, cues: pa.Array, prefix_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of words that match a cue, and the index of each word's most significant cue."""
        positions = np.flatnonzero(prefix_mask[words.beginnings(_STEM_LENGTHS[0])])
        terminated_words = pc.binary_join_element_wise(
            words.strings().take(positions), "", " "
        )
        terminated_words = terminated_words.cast(pa.binary()).dictionary_encode()
        lookup_keys = [
            terminated_words.dictionary,
            *(
                pc.binary_slice(terminated_words.dictionary, 0, length)
                for length in _STEM_LENGTHS
            ),
        ]
        ranks = (
            pc.index_in(pa.concat_arrays(lookup_keys), cues)
            .fill_null(len(cues))
            .to_numpy()
        )
        best_ranks = ranks.reshape(len(lookup_keys), -1).min(axis=0)[
            terminated_words.indices.to_numpy()
        ]
        return positions[best_ranks < len(cues)], best_ranks[best_ranks < len(cues)]

    def _passages(
        self, words: Words, positions: np.ndarray, cue_indices: np.ndarray
    ) -> Iterator[list[tuple]]:
        token_scores = list(
            zip(
                positions.tolist(),
                (self.log_odds[cue_index] for cue_index in cue_indices.tolist()),
            )
        )
        score_offsets = np.searchsorted(positions, words.first).tolist()
        code_point_offsets = (
            lengths_to_offsets(words.data >> 6 != 0b10) if token_scores else None
        )
        for text_index, num_tokens in enumerate(np.diff(words.first).tolist()):
            # Scores are log-likelihood ratios, so the extreme-value scale is 1 and the per-token rate is the penalty.
            baseline = math.log1p(self.penalty * num_tokens)
            passages = []
            for first, last, score in find_maximal_segments(
                token_scores[score_offsets[text_index] : score_offsets[text_index + 1]],
                self.penalty,
            ):
                if score > baseline:
                    text_start, start, end = code_point_offsets[
                        [
                            words.text_offsets[text_index],
                            words.starts[first],
                            words.ends[last],
                        ]
                    ]
                    passages.append(
                        (start - text_start, end - text_start, score, score - baseline)
                    )
            yield passages

    def score_batches(self, batches: Batches) -> Batches:
        """Score Arrow batches of `(doc_id, text)`. This is the per-partition function used by `score`."""
        cues = pa.array(self.cues, pa.binary())
        prefix_mask = np.zeros(1 << 8 * _STEM_LENGTHS[0], bool)
        prefix_mask[
            [
                int.from_bytes(cue[: _STEM_LENGTHS[0]].rstrip(b" "), "little")
                for cue in self.cues
            ]
        ] = True
        for batch in slice_batches(batches):
            words = plain_words(batch["text"])
            passages_by_row = list(
                self._passages(words, *self._cued_words(words, cues, prefix_mask))
            )
            evidence = np.array(
                [
                    sum(excess for *_, excess in passages)
                    for passages in passages_by_row
                ],
                float,
            )
            score = 0.5 + 0.5 * np.tanh(
                (self.slope * np.log1p(evidence) + self.intercept) / 2
            )
            passages = [
                [(*passage, math.exp(-excess)) for *passage, excess in passages]
                for passages in passages_by_row
            ]
            columns = [
                batch["doc_id"],
                score,
                evidence,
                pa.array(passages, pa.list_(_PASSAGE_TYPE)),
            ]
            yield pa.record_batch(columns, ["doc_id", "score", "evidence", "passages"])


def _count_words_by_class(labelled_docs: DataFrame) -> DataFrame:
    def extract_word_contexts(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = plain_words(batch["text"])
            yield pa.record_batch(
                {
                    "word": words.strings(),
                    "context": words.run_hashes(_CONTEXT_WORDS).view(np.int64),
                }
            )

    toxic_occurrences = (
        labelled_docs.filter("toxic = 1")
        .select("text")
        .mapInArrow(extract_word_contexts, "word string, context long")
        .distinct()
    )
    clean_counts = count_words(labelled_docs.filter("toxic = 0"), plain_words)
    return (
        toxic_occurrences.select(
            "word", F.lit(1).alias("toxic"), F.lit(0).alias("clean")
        )
        .union(clean_counts.select("word", F.lit(0), "count"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _with_cues(word_counts: DataFrame) -> DataFrame:
    terminated_word = F.concat("word", F.lit(" ")).cast("binary")
    stems = [
        F.when(
            F.octet_length("word") >= length, F.substring(terminated_word, 1, length)
        )
        for length in _STEM_LENGTHS
    ]
    return word_counts.withColumn(
        "cue", F.explode(F.array(terminated_word, *stems))
    ).filter("cue is not null")


def _select_significant_cues(
    cue_counts: DataFrame,
    toxic_fraction: float,
    prior: float,
    min_log_odds: float,
    min_llr: float,
) -> DataFrame:
    """Filter cues by effect size (log-odds) and significance (log-likelihood ratio, LLR).

    `toxic_fraction` is the fraction of all tokens that belong to the toxic class.
    """
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")

    def llr_term(count: Column, expected_fraction: float) -> Column:
        return F.coalesce(
            count * F.log(count / ((toxic_count + clean_count) * expected_fraction)),
            F.lit(0.0),
        )

    log_odds = F.log(
        (toxic_count / toxic_fraction + prior)
        / (clean_count / (1 - toxic_fraction) + prior)
    )
    return (
        cue_counts.groupBy("cue")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(clean_count).alias("clean"))
        .withColumns(
            {
                "log_odds": log_odds,
                "surprise": llr_term(toxic_count, toxic_fraction)
                + llr_term(clean_count, 1 - toxic_fraction),
            }
        )
        .filter((F.col("log_odds") >= min_log_odds) & (F.col("surprise") >= min_llr))
    )


def fit_calibration(
    raw_scores: np.ndarray, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve to per-score document counts with Platt's smoothed targets; return `(slope, intercept)`."""
    totals = toxic_counts + clean_counts
    targets = toxic_counts * (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + 2
    ) + clean_counts / (clean_counts.sum() + 2)
    design = np.column_stack([raw_scores, np.ones(len(raw_scores))])

    def loss(coefficients: np.ndarray) -> float:
        return (
            totals @ np.logaddexp(0, design @ coefficients)
            - targets @ design @ coefficients
        )

    coefficients, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-7:
        probabilities = 0.5 + 0.5 * np.tanh(design @ coefficients / 2)
        hessian = design.T @ (
            design * (totals * probabilities * (1 - probabilities))[:, None]
        ) + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - totals * probabilities))
        while np.abs(step).max() > 1e-7 and loss(coefficients + step) >= loss(
            coefficients
        ):
            step /= 2
        coefficients += step
    return float(coefficients[0]), float(coefficients[1])


def _calibrate_model(model: ToxicityModel, labelled_docs: DataFrame) -> ToxicityModel:
    scored_docs = model.score(
        labelled_docs.select(F.col("toxic").alias("doc_id"), "text")
    ).withColumnRenamed("doc_id", "toxic")
    score_bin = F.round(F.log1p("evidence") / _CALIBRATION_STEP) * _CALIBRATION_STEP
    # Log-scale binning yields at most a few thousand rows, so the histogram is safe to collect.
    histogram = scored_docs.groupBy(score_bin).agg(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    )
    slope, intercept = fit_calibration(*np.array(sorted(histogram.collect())).T)
    return replace(model, slope=slope, intercept=intercept)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, prior: float = 1.0, min_odds_ratio: float = 20.0
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    The Dirichlet prior adds `prior` pseudocounts to each cue, split in proportion to each class's token count.
    After smoothing, a cue must be at least `min_odds_ratio` times as frequent in toxic texts, and significant
    after a multiple-testing correction for the number of distinct words in toxic texts.

    Null IDs and other label values are ignored, and conflicting labels resolve to 1. If either class has no
    words, the model scores every text 0.
    """
    resolved_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    with scratch_folder(docs.sparkSession, "toxicity") as scratch_dir:
        texts = ensure_parallelism(docs.select("doc_id", "text"))
        labelled_docs = join_lookup(
            texts,
            write_and_reload(resolved_labels, f"{scratch_dir}/labels"),
            ["doc_id"],
            salt_from="text",
        )
        labelled_docs = write_and_reload(
            labelled_docs.select("toxic", sanitized_text()), f"{scratch_dir}/labelled"
        )
        class_totals = {name: F.sum(name) for name in ("toxic", "clean")}
        word_counts, metrics = write_with_metrics(
            _count_words_by_class(labelled_docs),
            f"{scratch_dir}/counts",
            tried=F.count_if(F.col("toxic") > 0),
            **class_totals,
        )
        if not (metrics["toxic"] and metrics["clean"]):
            return ToxicityModel([], [], 0.0)
        toxic_fraction = metrics["toxic"] / (metrics["toxic"] + metrics["clean"])
        selection_args = (
            toxic_fraction,
            prior,
            math.log(min_odds_ratio),
            math.log(metrics["tried"]),
        )

        # Assign each word to its most significant cue only, then retest the cues. Otherwise a stem whose
        # counts come from one toxic word would also flag other words with the same prefix.
        candidates = write_and_reload(
            _select_significant_cues(_with_cues(word_counts), *selection_args).select(
                "cue", "surprise"
            ),
            f"{scratch_dir}/cues",
        )
        best_cue = F.max_by("cue", F.struct("surprise", F.length("cue"))).alias("cue")
        word_cue_matches = join_lookup(
            _with_cues(word_counts), candidates, ["cue"], salt_from="word"
        )
        cues = _select_significant_cues(
            word_cue_matches.groupBy("word", "toxic", "clean").agg(best_cue),
            *selection_args,
        )
        cues = sorted(
            collect_bounded(cues, _MAX_CUES, "toxic cues"),
            key=lambda cue: (-cue.surprise, cue.cue),
        )

        non_cue_fractions = {
            name: (metrics[name] - sum(cue[name] for cue in cues) + prior)
            / (metrics[name] + prior)
            for name in class_totals
        }
        penalty = math.log(non_cue_fractions["clean"] / non_cue_fractions["toxic"])
        model = ToxicityModel(
            [bytes(cue.cue) for cue in cues], [cue.log_odds for cue in cues], penalty
        )
        return _calibrate_model(model, labelled_docs)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, preserving all columns. Does not shuffle."""

    @F.arrow_udf("double")
    def score_toxicity(texts: pa.Array) -> pa.Array:
        input_batch = pa.record_batch(
            {"doc_id": pa.nulls(len(texts), pa.int64()), "text": texts}
        )
        scores = [batch["score"] for batch in model.score_batches(iter([input_batch]))]
        return pa.chunked_array(scores, pa.float64()).combine_chunks()

    return ensure_parallelism(docs).filter(score_toxicity(sanitized_text()) < threshold)
