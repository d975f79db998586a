"""Monitor a deployed model's alerts, false negatives and feature dependence."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.classifier.evaluation import ranking_quality
from loglantern.classifier.model import LinearModel
from loglantern.classifier.scoring import score_text, score_logs, score_text_with_models
from loglantern.features.text import text_fields, with_label, with_text
from loglantern.functions.json_text import record_json
from loglantern.functions.measures import ratio_or_zero, record_count, suspicious_count
from loglantern.functions.requests import is_suspicious
from loglantern.functions.times import log_date
from loglantern.operators.ranking import top_k_per_group
from loglantern.plans.scratch import materialize
from loglantern.plans.sizing import broadcast_if_small
from loglantern.reports.panels import TOP_LIST_LENGTH, order_by_count_desc
from loglantern.schema import ATTACK_FIELDS, json_key
from loglantern.security.watchlist import deduplicate_watchlist


def daily_monitor(logs: DataFrame, model: LinearModel) -> DataFrame:
    """Compute daily alert counts, precision, recall and out-of-vocabulary rate."""
    flagged_count = F.count_if("flagged")
    tp = F.count_if(F.col("flagged") & is_suspicious())
    return (
        score_logs(logs, model)
        .groupBy(log_date())
        .agg(
            record_count(),
            flagged_count.alias("flagged"),
            suspicious_count(),
            ratio_or_zero(tp, flagged_count).alias("precision"),
            ratio_or_zero(tp, F.count_if(is_suspicious())).alias("recall"),
            ratio_or_zero(
                F.sum(F.col("terms") - F.col("known_terms")), F.sum("terms")
            ).alias("unknown_term_share"),
        )
    )


def top_flagged_addresses(
    logs: DataFrame, model: LinearModel, watchlist: DataFrame, k: int = TOP_LIST_LENGTH
) -> DataFrame:
    """Return the top `k` IP addresses per day by flagged request count, with their watchlist status."""
    flagged_ips = (
        score_logs(logs.dropna(subset=["logged_at", "ip_address"]), model)
        .groupBy(log_date(), "ip_address")
        .agg(F.count_if("flagged").alias("flagged"), record_count())
        .filter(F.col("flagged") > 0)
    )
    return (
        top_k_per_group(
            flagged_ips, ["log_date"], order_by_count_desc("ip_address", "flagged"), k
        )
        .join(
            broadcast_if_small(deduplicate_watchlist(watchlist)), "ip_address", "left"
        )
        .withColumn("watchlisted", F.col("listed_at").isNotNull())
        .select("log_date", "ip_address", "place", "flagged", "records", "watchlisted")
    )


def recall_by_pattern(logs: DataFrame, model: LinearModel) -> DataFrame:
    """Compute recall per attack pattern, with and without the attack fields.

    Live traffic does not populate the attack fields, so `blind_recall` is the recall to expect in production.
    """
    excluded_fields = model.vocabulary.settings.excluded_fields
    unannotated_text = record_json(
        text_fields(logs, [*excluded_fields, *ATTACK_FIELDS])
    )
    predictions = with_text(logs.filter(is_suspicious()), excluded_fields).select(
        "suspicious_pattern",
        (score_text("text", model)["score"] > 0).alias("caught"),
        (score_text(unannotated_text, model)["score"] > 0).alias("caught_blind"),
    )
    return predictions.groupBy("suspicious_pattern").agg(
        record_count(),
        F.count_if("caught").alias("flagged"),
        (F.count_if("caught") / F.count("*")).alias("recall"),
        F.count_if("caught_blind").alias("blind_flagged"),
        (F.count_if("caught_blind") / F.count("*")).alias("blind_recall"),
    )


def text_skew(logs: DataFrame, model: LinearModel) -> DataFrame:
    """Count prediction changes when records are serialized with sorted keys and explicit nulls at scoring time.

    Bigrams span field boundaries, so a different key order changes a record's terms and causes training-serving skew.
    """
    excluded_fields = model.vocabulary.settings.excluded_fields
    sorted_text = record_json(
        sorted(text_fields(logs, excluded_fields), key=json_key), keep_nulls=True
    )
    predictions = with_text(with_label(logs), excluded_fields).select(
        "label",
        (score_text("text", model)["score"] > 0).alias("flagged_as_trained"),
        (score_text(sorted_text, model)["score"] > 0).alias("flagged_as_sorted"),
    )
    return predictions.groupBy(*predictions.columns).agg(record_count())


def compare_models(logs: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Return one row of ranking metrics per `model`, evaluated on the same requests without attack fields."""
    unannotated, model_groups, scores_by_model = (
        with_label(logs.drop(*ATTACK_FIELDS)),
        defaultdict(list),
        {},
    )
    for name, model in models.items():
        excluded_fields = frozenset(model.vocabulary.settings.excluded_fields)
        # Score models with the same input text in one pass. A raw record's `members` may contain any field.
        model_groups[
            (
                excluded_fields
                if "members" in logs.columns
                else excluded_fields.intersection(unannotated.columns)
            )
        ].append(name)
    for excluded_fields, names in model_groups.items():
        scores = score_text_with_models("text", [models[name] for name in names]).alias(
            "scores"
        )
        scored = materialize(
            with_text(unannotated, sorted(excluded_fields)).select("label", scores),
            "scores",
        )
        scores_by_model |= {
            name: scored.select("label", F.col("scores")[i].alias("score"))
            for i, name in enumerate(names)
        }
    metric_dfs = [
        ranking_quality(scores_by_model[name]).select(F.lit(name).alias("model"), "*")
        for name in models
    ]
    return reduce(lambda acc, df: acc.unionByName(df), metric_dfs)
