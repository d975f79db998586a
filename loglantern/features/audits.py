"""Term-level audits for label leakage and vocabulary drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.features.text import TextSettings, with_label, with_text
from loglantern.features.vocabulary import (
    VOCABULARY_SIZE,
    Vocabulary,
    count_terms,
    top_terms,
)
from loglantern.functions.measures import sum_or_zero, suspicious_count
from loglantern.plans.scratch import materialize
from loglantern.plans.sizing import broadcast_if_small
from loglantern.sources.tables import local_table


def audit_label_leakage(
    logs: DataFrame, settings: TextSettings, min_coverage_percent: int = 1
) -> DataFrame:
    """Return per-class record counts for terms found in at least `min_coverage_percent` of suspicious records.

    `coverage` is the fraction of suspicious records that contain the term. `purity` is the fraction of
    records containing the term that are suspicious. Values near 1 for both indicate label leakage.
    """

    def sum_doc_counts(label: int) -> Column:
        return sum_or_zero(F.when(F.col("part") == label, F.col("doc_count")))

    suspicious_records = F.col("suspicious_records")
    total_suspicious = logs.agg(suspicious_count()).scalar()
    return (
        count_terms(
            with_text(with_label(logs), settings.excluded_fields),
            settings,
            part=F.col("label"),
        )
        .groupBy("term")
        .agg(
            sum_doc_counts(1).alias("suspicious_records"),
            sum_doc_counts(0).alias("normal_records"),
        )
        .filter(
            (suspicious_records > 0)
            & (suspicious_records * 100 >= total_suspicious * min_coverage_percent)
        )
        .withColumn("coverage", suspicious_records / total_suspicious)
        .withColumn(
            "purity",
            suspicious_records / (suspicious_records + F.col("normal_records")),
        )
    )


def vocabulary_drift(
    logs: DataFrame, deployed: Vocabulary, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compare the deployed vocabulary with one fitted on `logs`, marking each term `kept`, `new` or `dropped`."""
    settings = deployed.settings
    counts = materialize(
        count_terms(with_text(logs, settings.excluded_fields), settings), "term-counts"
    )
    deployed_terms = local_table(
        logs.sparkSession,
        zip(deployed.terms.to_pylist(), deployed.idf),
        "term string, deployed_idf double",
    )
    combined_terms = (
        top_terms(counts, size)
        .withColumn("fresh", F.lit(True))
        .unionByName(
            counts.join(broadcast_if_small(deployed_terms), "term", "left_semi"),
            allowMissingColumns=True,
        )
        .unionByName(deployed_terms, allowMissingColumns=True)
    )
    status = (
        F.when(F.count("deployed_idf") == 0, "new")
        .when(F.count("fresh") == 0, "dropped")
        .otherwise("kept")
    )
    term_stats = combined_terms.groupBy("term").agg(
        status.alias("status"),
        F.coalesce(F.max("doc_count"), F.lit(0)).alias("doc_count"),
        F.max("deployed_idf").alias("deployed_idf"),
    )
    current_idf = (
        F.log((1 + logs.agg(F.count("*")).scalar()) / (1 + F.col("doc_count"))) + 1
    )
    return term_stats.select(
        "term", "status", "doc_count", current_idf.alias("current_idf"), "deployed_idf"
    )
