"""Classifier evaluation metrics, all computed from the output of `score_logs`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.measures import (
    ratio_or_zero,
    record_count,
    sum_or_zero,
    sums,
    suspicious_count,
)
from loglantern.functions.requests import NORMAL, SUSPICIOUS, is_suspicious
from loglantern.operators.ranking import with_running_totals
from loglantern.plans.scratch import materialize

_TIE_DECIMALS = 9
_BLOCKS_PER_SCORE_UNIT = 1_000


def _compute_confusion_matrix(scored: DataFrame) -> DataFrame:
    flagged = F.col("flagged")
    suspicious = is_suspicious()
    return scored.agg(
        F.count_if(flagged & suspicious).alias("true_positives"),
        F.count_if(flagged & ~suspicious).alias("false_positives"),
        F.count_if(~flagged & suspicious).alias("false_negatives"),
        F.count_if(~flagged & ~suspicious).alias("true_negatives"),
    )


def _confusion_matrix_columns() -> list[Column]:
    return [
        F.col(name)
        for name in (
            "true_positives",
            "false_positives",
            "false_negatives",
            "true_negatives",
        )
    ]


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def classification_report(scored: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages and accuracy."""
    tp, fp, fn, tn = _confusion_matrix_columns()
    neg_metrics = _class_metrics(tn, fn, fp)
    pos_metrics = _class_metrics(tp, fp, fn)
    neg_support, pos_support = tn + fp, tp + fn
    total = neg_support + pos_support
    weighted_metrics = {
        name: ratio_or_zero(
            neg_metrics[name] * neg_support + pos_metrics[name] * pos_support, total
        )
        for name in neg_metrics
    }

    def build_row(row_name: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_cols = [value.alias(name) for name, value in metrics.items()]
        return F.struct(
            F.lit(row_name).alias("report_row"), *metric_cols, support.alias("support")
        )

    rows = F.array(
        build_row("0", neg_metrics, neg_support),
        build_row("1", pos_metrics, pos_support),
        build_row(
            "macro",
            {name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in neg_metrics},
            total,
        ),
        build_row("weighted", weighted_metrics, total),
        build_row(
            "accuracy", dict.fromkeys(neg_metrics, ratio_or_zero(tp + tn, total)), total
        ),
    )
    return _compute_confusion_matrix(scored).select(F.inline(rows))


def prediction_summary(scored: DataFrame) -> DataFrame:
    """Return one row with the record count, the count per predicted class and the actual suspicious count."""
    return scored.agg(
        record_count(),
        F.count_if("flagged").alias("predicted_suspicious"),
        F.count_if(~F.col("flagged")).alias("predicted_normal"),
        F.count_if(is_suspicious()).alias("true_suspicious"),
    )


def prediction_distribution(scored: DataFrame) -> DataFrame:
    """Count total and actually suspicious records per predicted class. Both classes always have a row."""
    tp, fp, fn, tn = _confusion_matrix_columns()
    rows = F.stack(F.lit(2), F.lit(NORMAL), tn + fn, fn, F.lit(SUSPICIOUS), tp + fp, tp)
    return _compute_confusion_matrix(scored).select(
        rows.alias("predicted_label", "records", "true_suspicious")
    )


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 at each probability threshold from 1% to 99%.

    Each record is binned once, at the highest threshold it strictly exceeds; the 99 rows are cumulative
    sums over that histogram.
    """
    nearest_percent = F.round(F.col("probability") * 100).cast("int")
    threshold_bin = F.when(
        F.col("probability") > nearest_percent / 100, nearest_percent
    ).otherwise(nearest_percent - 1)
    histogram = scored.groupBy(threshold_bin.alias("threshold_percent")).agg(
        F.count_if(is_suspicious()).alias("positives"),
        F.count_if(~is_suspicious()).alias("negatives"),
    )
    percents = scored.sparkSession.range(1, 100, numPartitions=1)
    thresholds = percents.select(F.col("id").cast("int").alias("threshold_percent"))
    above_window = Window.orderBy("threshold_percent").rowsBetween(
        0, Window.unboundedFollowing
    )
    below_window = Window.orderBy("threshold_percent").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        histogram.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold_percent")
        .agg(*sums("positives", "negatives"))
        .select(
            "threshold_percent",
            F.sum("positives").over(above_window).alias("true_positives"),
            F.sum("negatives").over(above_window).alias("false_positives"),
            F.sum("positives").over(below_window).alias("false_negatives"),
            F.sum("negatives").over(below_window).alias("true_negatives"),
        )
        .filter(F.col("threshold_percent") >= 1)
        .fillna(0)
        .withColumns(_class_metrics(*_confusion_matrix_columns()[:3]))
    )


def calibration(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean predicted probability and the observed suspicious rate per probability bin.

    The two match only if the model is well calibrated, which alert levels assume.
    """
    bin_index = F.least(F.floor(F.col("probability") * num_bins), F.lit(num_bins - 1))
    return scored.groupBy((bin_index / num_bins).alias("probability_from")).agg(
        record_count(),
        suspicious_count(),
        F.avg("probability").alias("mean_probability"),
        F.avg(is_suspicious().cast("int")).alias("suspicious_share"),
    )


def ranking_quality(scored: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC, average precision and log loss, without binning or sampling scores."""
    neg_margin = F.when(is_suspicious(), -F.col("score")).otherwise(F.col("score"))
    loss = F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
    stats_by_score = scored.groupBy(
        F.round(-F.col("score"), _TIE_DECIMALS).alias("level")
    ).agg(
        record_count(),
        F.count_if(is_suspicious()).alias("positives"),
        F.sum(loss).alias("loss"),
    )
    ranked = with_running_totals(
        materialize(stats_by_score, "score-levels"),
        keys=[],
        order=F.col("level"),
        block=F.floor(F.col("level") * _BLOCKS_PER_SCORE_UNIT),
        totals={"records_so_far": "records", "positives_so_far": "positives"},
    )
    positives = F.col("positives").cast("double")
    cumulative_positives = F.col("positives_so_far")
    negatives = F.col("records") - positives
    precision = cumulative_positives / F.col("records_so_far")
    num_pairs = F.sum(positives) * F.sum(negatives)
    return ranked.agg(
        sum_or_zero("records").alias("records"),
        sum_or_zero("positives").alias("positives"),
        F.try_divide(
            F.sum(negatives * (cumulative_positives - positives / 2)), num_pairs
        ).alias("roc_auc"),
        F.when(num_pairs > 0, F.sum(positives * precision) / F.sum(positives)).alias(
            "average_precision"
        ),
        F.try_divide(F.sum("loss"), F.sum("records")).alias("log_loss"),
    )
