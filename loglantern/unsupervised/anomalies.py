"""Anomaly scoring and ranking of requests based on term rarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.classifier.scoring import DISPLAY_FIELDS
from loglantern.features.term_matrix import extract_terms
from loglantern.features.text import TextSettings, with_text
from loglantern.features.vocabulary import (
    VOCABULARY_SIZE,
    Vocabulary,
    count_terms,
    top_terms,
)
from loglantern.functions.measures import ratio_or_zero, record_count, sums
from loglantern.functions.times import HOUR, slot_number
from loglantern.operators.ranking import with_running_totals
from loglantern.operators.skew import join_lookup
from loglantern.plans.scratch import materialize, materialized

# Round scores so that floating-point summation order across tasks cannot break ties.
_DECIMALS = 6
_BLOCKS_PER_SCORE_UNIT = 1_000

# Common terms are copied to every task to avoid shuffling their occurrences. These thresholds affect only
# performance, not scores; a larger vocabulary becomes worthwhile as traffic grows.
_MOST_COMMON_TERMS = 250_000
_MIN_VISITS_PER_COMMON_TERM = 2
_MIN_COMMON_TERM_FREQUENCY = 2e-6


def compute_term_rarities(
    logs_df: DataFrame, settings: TextSettings
) -> tuple[DataFrame, Vocabulary]:
    """Return each term's `rarity` and a vocabulary of the most common terms.

    Rarity is the negative log of the weighted fraction of visits that contain the term. A visit is one IP
    address in one clock hour, and its requests share a total weight of 1. This keeps a request flood from
    looking normal, while a low-volume client that calls every hour does become part of the baseline.
    """
    visit_key = F.struct("ip_address", slot_number(HOUR).alias("hour"))
    with materialized(
        logs_df.groupBy(visit_key.alias("visit")).agg(record_count()), "visit-sizes"
    ) as visits_df:
        requests_df = with_text(logs_df, settings.excluded_fields).withColumn(
            "visit", visit_key
        )
        requests_df = join_lookup(requests_df, visits_df, ["visit"], salt_from="log_id")
        counts_df = count_terms(requests_df, settings, weight=1 / F.col("records"))
        num_visits = visits_df.count()
        rarity = F.log(num_visits / F.col("doc_weight")).alias("rarity")
        rarities_df = materialize(
            counts_df.select("term", "doc_weight", rarity), "rarities"
        )
    vocab_size = min(
        max(num_visits // _MIN_VISITS_PER_COMMON_TERM, VOCABULARY_SIZE),
        _MOST_COMMON_TERMS,
    )
    candidates_df = rarities_df.filter(
        F.col("doc_weight") >= num_visits * _MIN_COMMON_TERM_FREQUENCY
    )
    common_terms = (
        top_terms(candidates_df, vocab_size, by="doc_weight")
        .select("term", "rarity")
        .collect()
    )
    return rarities_df.drop("doc_weight"), Vocabulary.of(settings, dict(common_terms))


def _score_common_terms(text_col: Column | str, common_vocab: Vocabulary) -> Column:
    """Return a struct of term count (`terms`), summed common-term rarity (`common`) and remaining terms (`others`)."""

    @F.arrow_udf("terms bigint, common double, others array<string>")
    def score_texts(texts: pa.Array) -> pa.Array:
        extracted = extract_terms(texts, common_vocab.settings.stop_words)
        vocab_indices = (
            pc.index_in(extracted.terms, common_vocab.terms)
            .fill_null(-1)
            .to_numpy()[extracted.codes]
        )
        rare_indices = np.flatnonzero(vocab_indices < 0)
        rare_indices = rare_indices[
            np.argsort(extracted.rows[rare_indices], kind="stable")
        ]
        offsets = np.searchsorted(
            extracted.rows[rare_indices], np.arange(len(texts) + 1)
        )
        columns = [
            np.bincount(extracted.rows, minlength=len(texts)),
            np.bincount(
                extracted.rows,
                np.append(common_vocab.idf, 0)[vocab_indices],
                len(texts),
            ).astype(float),
            pa.ListArray.from_arrays(
                offsets, extracted.terms.take(extracted.codes[rare_indices])
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["terms", "common", "others"])

    return score_texts(text_col)


def _compute_mean_rarities(logs_df: DataFrame, settings: TextSettings) -> DataFrame:
    """Compute each request's mean term rarity, scoring common terms map-side and joining only the rare ones."""
    rarities_df, common_vocab = compute_term_rarities(logs_df, settings)
    display_cols = [name for name in DISPLAY_FIELDS if name in logs_df.columns]
    partial_scores_df = with_text(logs_df, settings.excluded_fields).select(
        *display_cols, _score_common_terms("text", common_vocab).alias("weighed")
    )
    with materialized(partial_scores_df, "weighed-requests") as requests_df:
        rare_terms_df = requests_df.select(
            "log_id", F.explode("weighed.others").alias("term")
        )
        joined_df = join_lookup(
            rare_terms_df, rarities_df, ["term"], salt_from="log_id"
        ).select("log_id", "rarity")
        # The join spreads a request's terms across partitions, so map-side aggregation would only waste memory.
        rare_sums_df = (
            joined_df.repartition("log_id").groupBy("log_id").agg(*sums("rarity"))
        )
        mean_rarity = ratio_or_zero(
            F.col("weighed.common") + F.coalesce("rarity", F.lit(0.0)), "weighed.terms"
        )
        scores_df = requests_df.join(rare_sums_df, "log_id", "left").select(
            *display_cols, F.round(mean_rarity, _DECIMALS).alias("anomaly_score")
        )
        return materialize(scores_df, "anomaly-scores")


def anomaly_scores(logs_df: DataFrame, settings: TextSettings) -> DataFrame:
    """Score and rank requests by mean term rarity. Rank 1 is the most anomalous, and ties share a rank."""
    scores_df = _compute_mean_rarities(logs_df, settings)
    negated_score = -F.col("anomaly_score")
    cumulative_df = with_running_totals(
        scores_df.groupBy("anomaly_score").agg(record_count()),
        keys=[],
        order=negated_score,
        block=F.floor(negated_score * _BLOCKS_PER_SCORE_UNIT),
        totals={"so_far": "records"},
    )
    ranks_df = materialize(
        cumulative_df.select(
            "anomaly_score", (F.col("so_far") - F.col("records") + 1).alias("rank")
        ),
        "ranks",
    )
    return join_lookup(
        scores_df, ranks_df, ["anomaly_score"], salt_from="log_id"
    ).select(*scores_df.columns, "rank")
