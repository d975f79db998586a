"""Queries for each stage of the TF-IDF feature pipeline, run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loglantern.features import audits, text, vocabulary
from loglantern.features.text import text_settings
from loglantern.plans.scratch import new_scratch_path
from loglantern.sources.tables import local_table, request_logs


def _load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.with_text(text.with_label(request_logs(spark, data_dir)))


def _load_filtered_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.remove_stop_words(
        text.tokenize(_load_corpus(spark, data_dir)),
        text_settings(spark, data_dir).stop_words,
    )


def with_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logs with labels normalised to 0 or 1."""
    return text.with_label(request_logs(spark, data_dir))


def drop_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logs without the label column, for use as model input."""
    return text.drop_label(request_logs(spark, data_dir))


def record_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training corpus: each record as JSON text, with the label moved to a separate column."""
    return _load_corpus(spark, data_dir).select("log_id", "label", "text")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip JSON punctuation from each record's text, keeping apostrophes for training but not for scoring."""
    cleaned = text.with_cleaned_texts(_load_corpus(spark, data_dir))
    return cleaned.select("log_id", "training_text", "scoring_text")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's tokens in order."""
    return text.tokenize(_load_corpus(spark, data_dir)).select("log_id", "tokens")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's tokens with stop words removed."""
    return _load_filtered_tokens(spark, data_dir).select("log_id", "kept_tokens")


def ngram_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's unigrams and bigrams, including stop words."""
    return text.ngram_terms(
        text.tokenize(_load_corpus(spark, data_dir)), "tokens"
    ).select("log_id", "terms")


def record_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's tokens and the terms used as classifier input."""
    return text.ngram_terms(_load_filtered_tokens(spark, data_dir)).select(
        "log_id", "tokens", "terms"
    )


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 4,000 terms and their counts in descending order of frequency."""
    return vocabulary.top_terms(
        vocabulary.count_terms(
            _load_corpus(spark, data_dir), text_settings(spark, data_dir)
        )
    )


def vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the vocabulary, and return each term with its index, counts and IDF."""
    output_dir = new_scratch_path(spark, "vocabulary")
    return vocabulary.store_vocabulary(
        _load_corpus(spark, data_dir), text_settings(spark, data_dir), output_dir
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inverse document frequency of each vocabulary term."""
    fitted_vocabulary = vocabulary.fit_vocabulary(
        _load_corpus(spark, data_dir), text_settings(spark, data_dir)
    )
    return local_table(
        spark,
        zip(fitted_vocabulary.terms.to_pylist(), fitted_vocabulary.idf),
        "term string, idf double",
    )


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised TF-IDF matrix for all logs, with one row per record and term."""
    corpus = _load_corpus(spark, data_dir)
    return vocabulary.tfidf_rows(
        corpus, vocabulary.fit_vocabulary(corpus, text_settings(spark, data_dir))
    )


def label_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label leakage for each term that is common in suspicious records."""
    return audits.audit_label_leakage(
        request_logs(spark, data_dir), text_settings(spark, data_dir)
    )
