"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.llm import personal_data, secret_scan
from loglantern.llm.decontamination import flag_contamination
from loglantern.llm.embedding_dedup import embedding_groups
from loglantern.llm.language_id import train_language_identifier
from loglantern.llm.language_model import train_language_model
from loglantern.llm.line_dedup import drop_common_lines
from loglantern.llm.mixing import mix_sources
from loglantern.llm.near_duplicates import find_near_duplicate_groups
from loglantern.llm.tables import read_corpus_table
from loglantern.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model


def _is_held_out(num_folds: int, holdout_fold: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null ID are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(holdout_fold)
        .alias("held_out")
    )


def _summarize_spans(
    annotated_docs: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Return counts and a digest of the `base_kinds` spans, plus all spans serialized as `kind:start:end`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(selected_spans: Column) -> Column:
        span_strings = F.transform(
            selected_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return annotated_docs.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a data mix that downweights the largest sources."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents; return line counts and a digest of the remaining text."""
    deduplicated_docs = drop_common_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        min_documents=10,
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return deduplicated_docs.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group at a cosine similarity threshold of 0.9."""
    return embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions = train_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "family")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with unigram and hidden Markov models, holding out a tenth from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(10, 0)
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return flag_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out, "score", predicted, F.size("passages").alias("n_passages")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the personal data spans in each document, ordered by kind and then start offset."""
    annotated_docs = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    spans_by_kind = F.concat(
        *map(filter_by_kind, [*personal_data.SEED_KINDS, personal_data.DISCOVERED_KIND])
    )
    return _summarize_spans(annotated_docs, spans_by_kind, personal_data.SEED_KINDS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secret spans in each document, ordered by start offset and then kind."""
    annotated_docs = secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _summarize_spans(annotated_docs, F.col("spans"), secret_scan.FORMAT_KINDS)
