"""Vocabulary selection and TF-IDF weighting."""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loglantern.errors import InputError
from loglantern.features.term_matrix import (
    TfidfMatrix,
    count_cells,
    extract_terms,
    duplicate_cell_columns,
    tfidf,
    with_bigrams,
)
from loglantern.features.text import TextSettings
from loglantern.features.tokenized import TokenizedBatch, map_tokens
from loglantern.functions.measures import sums
from loglantern.plans.sizing import collect_bounded
from loglantern.schema import to_ddl
from loglantern.sources import files
from loglantern.sources.tables import local_table, replace_output

VOCABULARY_SIZE = 4_000
# The vocabulary is copied to every task, so its size is checked whenever one is built or loaded.
MAX_VOCABULARY_SIZE = 1_000_000

# Number of per-batch count rows a task buffers before merging and emitting them.
_COUNTS_PER_MERGE = 750_000
_MOST_ROWS = 2**31 - 2
_TEXTS_PER_CONTENDER = 100_000
# Minimum corpus size at which an extra pass to find the most frequent words is worth its cost.
_WORDS_FIRST_FROM_TEXTS = 1_000_000
_SETTINGS_KEY = "text_settings"


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Feature terms in code point order, with their inverse document frequencies and text settings."""

    settings: TextSettings
    terms: pa.Array
    idf: np.ndarray

    @classmethod
    def of(cls, settings: TextSettings, idf_by_term: dict[str, float]) -> "Vocabulary":
        """Build a vocabulary from a term-to-IDF mapping."""
        terms = sorted(idf_by_term)
        return cls(
            settings,
            pa.array(terms, pa.string()),
            np.array([idf_by_term[term] for term in terms], float),
        )

    def features(self, texts: pa.Array) -> TfidfMatrix:
        """Compute the TF-IDF matrix for a batch of texts."""
        return tfidf(
            extract_terms(texts, self.settings.stop_words), self.terms, self.idf
        )


def _term_counts(texts: TokenizedBatch, weighted: bool) -> pa.RecordBatch:
    terms, rows, codes, _ = with_bigrams(texts.tokens)
    duplicate_codes = duplicate_cell_columns(rows, codes)
    totals = np.bincount(codes, minlength=len(terms))
    counts = {
        "total_count": totals,
        "doc_count": totals - np.bincount(duplicate_codes, minlength=len(terms)),
    }
    if weighted:
        rows, codes, _ = count_cells(rows, codes)
        counts["doc_weight"] = np.bincount(
            codes, texts.numbers[rows], len(terms)
        ).astype(float)
    return pa.record_batch({"term": terms, **counts}).filter(totals > 0)


def _word_counts(texts: TokenizedBatch) -> pa.RecordBatch:
    words, _, codes = texts.tokens
    totals = np.bincount(codes, minlength=len(words))
    return pa.record_batch({"term": words, "total_count": totals}).filter(totals > 0)


def _term_counts_for_words(texts: TokenizedBatch, words: pa.Array) -> pa.RecordBatch:
    """Count `words` and their bigrams. Other words map to null, so they still separate their neighbours."""
    codes = (
        pc.index_in(texts.tokens.words, words)
        .fill_null(len(words))
        .to_numpy()
        .take(texts.tokens.codes)
    )
    tokens = texts.tokens._replace(
        words=pa.concat_arrays([words, pa.nulls(1, words.type)]), codes=codes
    )
    return _term_counts(texts._replace(tokens=tokens), weighted=False).drop_null()


def _merged(
    counts_by_part: dict[int, list[pa.RecordBatch]],
) -> Iterator[pa.RecordBatch]:
    for part, batches in counts_by_part.items():
        counts = pa.Table.from_batches(batches)
        terms = counts["term"].combine_chunks().dictionary_encode()
        merged = {
            "part": pa.repeat(part, len(terms.dictionary)),
            "term": terms.dictionary,
        }
        for name in counts.column_names[1:]:
            values = counts[name].to_numpy()
            merged[name] = np.bincount(terms.indices.to_numpy(), values).astype(
                values.dtype
            )
        yield pa.record_batch(merged)


def count_terms(
    corpus: DataFrame,
    settings: TextSettings,
    part: Column | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Compute each term's total occurrences (`total_count`) and document frequency (`doc_count`).

    `part` is an optional grouping key and must be a non-null, low-cardinality integer. With `weight`,
    `doc_weight` sums the weights of the texts containing the term. Counts are pre-aggregated in each task before the
    shuffle, so a term in every record is not a hot key. A `tokenized` corpus is supported only without `weight`.
    """
    weighted = weight is not None
    if weighted and "text" not in corpus.columns:
        raise InputError("Weighted term counts need the texts themselves.")
    measures = {"total_count": "bigint", "doc_count": "bigint"} | (
        {"doc_weight": "double"} if weighted else {}
    )
    weight_col = F.lit(weight).cast("double") if weighted else None
    return _aggregate_counts(
        corpus,
        settings,
        lambda texts: _term_counts(texts, weighted),
        measures,
        part,
        weight_col,
    )


def _aggregate_counts(
    corpus: DataFrame,
    settings: TextSettings,
    count_func: Callable[[TokenizedBatch], pa.RecordBatch],
    measures: dict[str, str],
    part: Column | None = None,
    weight_col: Column | None = None,
) -> DataFrame:
    flush_threshold = _COUNTS_PER_MERGE

    def count_batches(batches: Iterator[TokenizedBatch]) -> Iterator[pa.RecordBatch]:
        buffered_counts, size = defaultdict(list), 0
        for texts in batches:
            buffered_counts[texts.part].append(counts := count_func(texts))
            size += len(counts)
            if size >= flush_threshold:
                yield from _merged(buffered_counts)
                buffered_counts, size = defaultdict(list), 0
        yield from _merged(buffered_counts)

    schema = f"part bigint, term string, {to_ddl(measures)}"
    counts = map_tokens(
        corpus, settings.stop_words, count_batches, schema, part, weight_col
    )
    return counts.groupBy(["term"] if part is None else ["part", "term"]).agg(
        *sums(*measures)
    )


def top_terms(
    term_counts: DataFrame, size: int = VOCABULARY_SIZE, by: str = "total_count"
) -> DataFrame:
    """Return the `size` most frequent terms, breaking ties by ascending term for deterministic results."""
    if not 0 < size <= MAX_VOCABULARY_SIZE:
        raise InputError(
            f"A vocabulary holds from 1 to {MAX_VOCABULARY_SIZE:,} terms, not {size:,}."
        )
    return term_counts.orderBy(F.desc(by), "term").limit(size)


def collect_top_terms(
    term_counts: DataFrame,
    texts: int,
    size: int = VOCABULARY_SIZE,
    by: str = "total_count",
) -> list[Row]:
    """Collect `top_terms` to the driver. `texts` is the number of texts in the corpus.

    Every task would otherwise send its local top `size` terms, nearly all too rare to qualify. Rare
    terms are therefore filtered out first and considered only if too few candidates remain.
    """
    min_count = texts // _TEXTS_PER_CONTENDER
    candidates = top_terms(
        term_counts.filter(F.col(by) >= min_count), size, by
    ).collect()
    return (
        candidates
        if len(candidates) == size or not min_count
        else top_terms(term_counts, size, by).collect()
    )


def smoothed_idf(num_docs: int, doc_count: int) -> float:
    """Compute IDF, smoothed as if one extra document contained every term. The result is at least 1."""
    return math.log((1 + num_docs) / (1 + doc_count)) + 1


def choose_vocabulary(
    term_counts: DataFrame,
    num_docs: int,
    settings: TextSettings,
    size: int = VOCABULARY_SIZE,
) -> Vocabulary:
    """Build a vocabulary from the term counts of `num_docs` texts."""
    top_rows = collect_top_terms(term_counts, num_docs, size)
    return Vocabulary.of(
        settings, {row.term: smoothed_idf(num_docs, row.doc_count) for row in top_rows}
    )


def fit_vocabulary_from_tokens(
    tokens: DataFrame,
    num_docs: int,
    settings: TextSettings,
    size: int = VOCABULARY_SIZE,
) -> Vocabulary:
    """Fit a vocabulary on a `tokenized` corpus of `num_docs` texts, pruning bigrams that cannot qualify.

    IDs and numbers inflate bigram cardinality, but no bigram is more frequent than either of its words. Large corpora
    therefore pair only the top `size` words, falling back to a full count if a pruned term could tie a selected one.
    """
    if num_docs >= _WORDS_FIRST_FROM_TEXTS:
        word_measures = {"total_count": "bigint"}
        top_words = top_terms(
            _aggregate_counts(tokens, settings, _word_counts, word_measures), size
        ).collect()
        words = pa.array([row.term for row in top_words], pa.string())
        measures = word_measures | {"doc_count": "bigint"}
        counts = _aggregate_counts(
            tokens,
            settings,
            lambda texts: _term_counts_for_words(texts, words),
            measures,
        )
        top_rows = collect_top_terms(counts, num_docs, size)
        if (
            len(top_words) < size
            or top_rows[-1].total_count > top_words[-1].total_count
        ):
            return Vocabulary.of(
                settings,
                {row.term: smoothed_idf(num_docs, row.doc_count) for row in top_rows},
            )
    return choose_vocabulary(count_terms(tokens, settings), num_docs, settings, size)


def fit_vocabulary(
    corpus: DataFrame, settings: TextSettings, size: int = VOCABULARY_SIZE
) -> Vocabulary:
    """Fit a vocabulary on a corpus."""
    return choose_vocabulary(
        count_terms(corpus, settings), corpus.count(), settings, size
    )


def store_vocabulary(
    corpus: DataFrame, settings: TextSettings, folder: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Fit a vocabulary, save it with its term counts, and return the saved table."""
    num_docs = corpus.count()
    top_rows = sorted(
        collect_top_terms(count_terms(corpus, settings), num_docs, size),
        key=lambda row: row.term,
    )
    rows = [
        (
            row.term,
            index,
            row.total_count,
            row.doc_count,
            smoothed_idf(num_docs, row.doc_count),
        )
        for index, row in enumerate(top_rows)
    ]
    schema = (
        "term string, term_index int, total_count bigint, doc_count bigint, idf double"
    )
    return write_term_table(
        local_table(corpus.sparkSession, rows, schema), settings, folder
    )


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a vocabulary saved by `store_vocabulary`."""
    rows, settings = read_term_table(spark, path)
    return Vocabulary.of(settings, {row.term: row.idf for row in rows})


def write_term_table(
    table: DataFrame, settings: TextSettings, folder: str
) -> DataFrame:
    """Overwrite the term table as a single file, storing the text settings in its schema metadata."""
    with_metadata = table.withMetadata(
        "term", {_SETTINGS_KEY: json.dumps(asdict(settings))}
    )
    return replace_output(with_metadata.coalesce(1), folder)


def read_term_table(
    spark: SparkSession,
    path: str,
    stop_words: DataFrame | None = None,
    one_model: bool = True,
) -> tuple[list[Row], TextSettings]:
    """Read a saved term table's rows and settings. `stop_words` is required if the table has no saved settings."""
    if not files.exists(spark, path) or not files.is_parquet(spark, path):
        raise InputError(
            f"There is no saved model or vocabulary at {path}; train one first."
        )
    table = spark.read.parquet(path)
    if not {"term", "idf"} <= set(table.columns):
        raise InputError(
            f"The table at {path} is no model or vocabulary: it needs the columns term and idf."
        )
    if settings_json := table.schema["term"].metadata.get(_SETTINGS_KEY):
        settings = TextSettings(
            **{
                name: tuple(values)
                for name, values in json.loads(settings_json).items()
            }
        )
    elif stop_words is not None:
        settings = TextSettings.from_table(stop_words)
    else:
        raise InputError(
            f"The table at {path} does not record its stop words, so they have to be given."
        )
    num_models = (
        1
        if one_model
        else table.groupBy("term").count().agg(F.max("count")).first()[0] or 1
    )
    return (
        collect_bounded(
            table,
            min(num_models * (MAX_VOCABULARY_SIZE + 1), _MOST_ROWS),
            f"terms in {path}",
        ),
        settings,
    )


def tfidf_rows(
    corpus: DataFrame, vocabulary: Vocabulary, key: str = "log_id"
) -> DataFrame:
    """Return the feature matrix in long format, `(key, term, term_count, weight)`, without a shuffle."""

    @F.arrow_udf("array<struct<term: string, term_count: bigint, weight: double>>")
    def compute_tfidf(texts: pa.Array) -> pa.Array:
        matrix = vocabulary.features(texts)
        return matrix.row_lists(
            term=vocabulary.terms.take(matrix.columns),
            term_count=matrix.counts,
            weight=matrix.values,
        )

    return corpus.select(key, F.inline(compute_tfidf("text")))
