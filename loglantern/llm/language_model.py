"""A hidden Markov language model, trained with Baum-Welch across all partitions of a corpus.

Hidden states emit symbols. The most frequent words and the end-of-text token each have a dedicated symbol.
All other words are hashed by prefix into bucket symbols. A bucket's probability is split among its words in
proportion to their smoothed counts, with one extra pseudocount reserved for out-of-vocabulary words.

The vocabulary is not truncated and grows with the corpus, so it is kept as a DataFrame. Only its head (the
most frequent words) is shipped to tasks; rare words are looked up with a join.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.llm.frames import (
    Batches,
    filter_most_frequent,
    sum_partition_vectors,
    sanitized_text,
)
from loglantern.llm.hidden_markov import Chain
from loglantern.llm.words import (
    Words,
    slice_batches,
    mixed,
    lengths_to_offsets,
    offsets_to_segment_ids,
    lengths_to_positions,
    spaced_words,
    count_words,
)
from loglantern.operators.skew import join_lookup
from loglantern.plans.scratch import (
    materialize,
    materialized,
    new_scratch_path,
    write_with_metrics,
)
from loglantern.plans.sizing import ensure_parallelism

SMOOTHING = 0.1

_NUM_PREFIX_BUCKETS = 2048
_END_SYMBOL = _NUM_PREFIX_BUCKETS
_MAX_WORD_SYMBOLS = 4096
_MIN_WORD_SYMBOL_COUNT = 20
# Emission prior: pseudocount tokens per state, distributed by corpus-wide symbol frequency.
_PRIOR_TOKENS = 200
# Scoring runs one step per token of the longest text in a batch, so large batches amortize the cost.
_SCORING_BATCH_BYTES = 4 << 20


def _hash_prefixes(words: Words) -> np.ndarray:
    return (mixed(words.beginnings(3)) % _NUM_PREFIX_BUCKETS).astype(np.uint16)


@dataclass(frozen=True)
class Head:
    """The most frequent words and their counts, in descending order. The first `own_symbols` have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    own_symbols: int

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the head, or the head's length if the word is absent."""
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()

    def symbols(self, words: Words, ranks: np.ndarray) -> np.ndarray:
        """Map each word to its symbol id."""
        return np.where(
            ranks < self.own_symbols, _END_SYMBOL + 1 + ranks, _hash_prefixes(words)
        ).astype(np.uint16)

    def sequences(
        self, words: Words, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as sequences terminated by the end symbol, and return the symbols and offsets."""
        terminated = np.insert(self.symbols(words, ranks), words.first[1:], _END_SYMBOL)
        return terminated, words.first + np.arange(len(words.first))

    def only_symbols(self) -> "Head":
        """Return only the words with dedicated symbols, which is all that encoding needs."""
        indices = np.arange(self.own_symbols)
        return Head(self.words.take(indices), self.counts[indices], self.own_symbols)


@dataclass(frozen=True)
class LanguageModel:
    """An HMM over symbols, plus the word counts that give each word's probability within its symbol."""

    chain: Chain
    head: Head
    symbol_mass: np.ndarray
    vocabulary: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, n_tokens, n_known, unigram_score, score, perplexity)` for every row.

        Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Both scores
        are log10 probabilities of the whole text: `unigram_score` from smoothed word counts, `score` from the HMM.

        A null or empty text has only the end-of-text token. Ids pass through, including nulls and duplicates,
        and other columns are ignored. Empty input produces empty output.
        """
        # The generated row ids are nondeterministic. Materialize them before use so task retries cannot change them.
        base_scores = self._score_without_rare_words(docs).withColumn(
            "row", F.monotonically_increasing_id()
        )
        base_scores = materialize(base_scores, "scores")
        rare_words = base_scores.select("row", F.explode("rare").alias("word"))
        rare_words = join_lookup(rare_words, self.vocabulary, ["word"], salt_from="row")
        correction = F.log10(F.col("count") / SMOOTHING + 1)
        corrections = rare_words.groupBy("row").agg(
            F.count("*").alias("found"), F.sum(correction).alias("gain")
        )
        log_total = math.log10(self.tokens + SMOOTHING * (self.distinct_tokens + 1))
        score = F.col("score") + F.col("gain")
        return (
            base_scores.join(corrections, "row", "left")
            .fillna(0, ["found", "gain"])
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.col("found")).alias("n_known"),
                (
                    F.col("log_counts") + F.col("gain") - F.col("n_tokens") * log_total
                ).alias("unigram_score"),
                score.alias("score"),
                F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
            )
        )

    def _score_without_rare_words(self, docs: DataFrame) -> DataFrame:
        """Score texts treating words outside the head as out-of-vocabulary, and list those words in `rare`."""
        chain = self.chain
        head = self.head
        num_texts = self.texts
        log_mass = np.log10(self.symbol_mass)

        def score_batches(batches: Batches) -> Batches:
            log_count_by_rank = np.log10(np.append(head.counts, 0) + SMOOTHING)
            for batch in slice_batches(batches, max_bytes=_SCORING_BATCH_BYTES):
                words = spaced_words(batch["text"])
                strings = words.strings()
                ranks = head.ranks(strings)
                symbols, offsets = head.sequences(words, ranks)
                rare_indices = np.flatnonzero(ranks == len(head.words))
                rare_offsets = np.searchsorted(rare_indices, words.first)
                log_counts = np.bincount(
                    offsets_to_segment_ids(words.first),
                    log_count_by_rank[ranks],
                    len(batch),
                )
                log_counts = log_counts + math.log10(num_texts + SMOOTHING)
                log_prob_given_symbols = log_counts - np.add.reduceat(
                    log_mass[symbols], offsets[:-1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(offsets),
                        "n_known": np.diff(words.first - rare_offsets)
                        + (num_texts > 0),
                        "log_counts": log_counts,
                        "score": chain.log10_likelihoods(symbols, offsets)
                        + log_prob_given_symbols,
                        "rare": pa.ListArray.from_arrays(
                            rare_offsets, strings.take(rare_indices)
                        ),
                    }
                )

        schema = "doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<string>"
        return ensure_parallelism(
            docs.select(F.col("doc_id").cast("long"), sanitized_text())
        ).mapInArrow(score_batches, schema)


def _build_vocabulary_head(
    vocabulary: DataFrame, num_tokens: int, head_size: int
) -> Head:
    top_words = filter_most_frequent(vocabulary, num_tokens, head_size).sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    counts = top_words["count"].to_numpy()
    num_word_symbols = min(
        int((counts >= _MIN_WORD_SYMBOL_COUNT).sum()), _MAX_WORD_SYMBOLS
    )
    return Head(top_words["word"].combine_chunks(), counts, num_word_symbols)


def _compute_symbol_mass(
    vocabulary: DataFrame, head: Head, num_texts: int
) -> np.ndarray:
    """Sum the smoothed word counts for each symbol."""
    num_symbols = _END_SYMBOL + 1 + head.own_symbols

    def compute_batch_masses(batches: Batches):
        for batch in batches:
            symbols = head.symbols(
                spaced_words(batch["word"]), head.ranks(batch["word"])
            )
            yield np.bincount(
                symbols, batch["count"].to_numpy() + SMOOTHING, num_symbols
            )

    mass = sum_partition_vectors(vocabulary, compute_batch_masses, num_symbols)
    mass[: _END_SYMBOL + 1] += SMOOTHING
    mass[_END_SYMBOL] += num_texts
    return mass


def _encode_texts(texts: DataFrame, head: Head) -> DataFrame:
    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = spaced_words(batch["text"])
            symbols, offsets = head.sequences(words, head.ranks(words.strings()))
            yield pa.record_batch(
                {
                    "symbols": [
                        sequence.tobytes()
                        for sequence in np.split(symbols, offsets[1:-1])
                    ]
                }
            )

    return texts.mapInArrow(encode_batches, "symbols binary")


def _compute_expected_counts(
    encoded: DataFrame, chain: Chain, stretch: int
) -> np.ndarray:
    float32_chain = Chain(*(table.astype(np.float32) for table in chain))

    def compute_batch_counts(batches: Batches):
        for batch in slice_batches(batches, "symbols", max_bytes=1 << 18):
            sequences = [
                np.frombuffer(buffer, np.uint16)
                for buffer in batch["symbols"].to_pylist()
            ]
            lengths = np.array([len(sequence) for sequence in sequences])
            chunk_counts = -(-lengths // stretch)
            offsets = lengths_to_offsets(lengths)
            chunk_offsets = np.append(
                np.repeat(offsets[:-1], chunk_counts)
                + stretch * lengths_to_positions(chunk_counts),
                offsets[-1],
            )
            symbols = np.concatenate(sequences)
            chunks_per_step = max((1 << 18) // stretch, 1)
            for start in range(0, len(chunk_offsets) - 1, chunks_per_step):
                yield float32_chain.expected_counts(
                    symbols, chunk_offsets[start : start + chunks_per_step + 1]
                )

    return sum_partition_vectors(encoded, compute_batch_counts, chain.size())


def train_language_model(
    docs: DataFrame,
    states: int = 12,
    passes: int = 5,
    stretch: int = 256,
    head_size: int = 1 << 18,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model to the `text` column. Null texts are treated as empty, and duplicate rows are all counted.

    Texts are encoded as symbols once. Each of the `passes` Baum-Welch iterations then sums expected counts
    over all tokens, in chunks of `stretch` tokens to keep memory use independent of text length. At most
    `head_size` words are shipped to tasks. Empty input produces a model with an empty vocabulary.
    """
    texts = ensure_parallelism(docs.select(sanitized_text()))
    word_counts = count_words(texts, spaced_words)
    vocabulary, metrics = write_with_metrics(
        word_counts,
        new_scratch_path(docs.sparkSession, "vocabulary"),
        words=F.sum("count"),
    )
    num_words = metrics["words"] or 0
    num_texts = docs.count()
    head = _build_vocabulary_head(vocabulary, num_words, head_size)
    mass = _compute_symbol_mass(vocabulary, head.only_symbols(), num_texts)

    chain = Chain.random(states, mass / mass.sum(), seed)
    with materialized(_encode_texts(texts, head.only_symbols()), "symbols") as encoded:
        for _ in range(passes):
            chain = chain.refitted(
                _compute_expected_counts(encoded, chain, stretch),
                _PRIOR_TOKENS * mass / mass.sum(),
            )
    return LanguageModel(
        chain,
        head,
        mass,
        vocabulary,
        num_texts,
        num_words + num_texts,
        metrics["rows"] + (num_texts > 0),
    )
