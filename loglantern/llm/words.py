"""Vectorized tokenization of Arrow text batches, and corpus word counts."""

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.llm.frames import Batches, sanitized_text

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_WORD_COUNT_BATCH_SIZE = 4_000_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the lengths of contiguous segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each element's segment ID, given the offsets of contiguous segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def slice_batches(
    batches: Batches,
    column: str = "text",
    max_bytes: int = 1 << 20,
    max_rows: int = 4096,
) -> Batches:
    """Split batches into bounded slices to limit memory use. A row larger than `max_bytes` gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def encode_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a UTF-8 buffer with a space after each text, and the text offsets. `texts` must not contain nulls."""
    delimited = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    offsets = lengths_to_offsets(pc.binary_length(delimited).to_numpy())
    return np.frombuffer(delimited.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _pack_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to eight bytes from each start offset into a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return (
        np.ndarray(len(data), "<u8", padded, strides=1)[starts]
        & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )


class Words(NamedTuple):
    """Tokenized texts, with words stored as byte ranges. Text `n` spans word indices `first[n]:first[n + 1]`."""

    data: np.ndarray
    text_offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = lengths_to_offsets(self.ends - self.starts).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[self.in_word])]
        return pa.Array.from_buffers(pa.string(), len(self.starts), buffers)

    def beginnings(self, length: int) -> np.ndarray:
        """Return each word's prefix of `length` bytes (at most eight), packed into a uint64."""
        return _pack_uint64(
            self.data, self.starts, np.minimum(self.ends - self.starts, length)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mixed(self.beginnings(8)) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunks)
        chunk_idx = lengths_to_positions(extra_chunks) + 1
        chunks = _pack_uint64(
            self.data,
            self.starts[word_idx] + 8 * chunk_idx,
            lengths[word_idx] - 8 * chunk_idx,
        )
        np.add.at(
            hashes,
            word_idx,
            mixed(mixed(chunks) + chunk_idx.astype(np.uint64) * GOLDEN_RATIO_64),
        )
        return mixed(hashes)

    def run_hashes(self, n: int) -> np.ndarray:
        """Return a hash of the n-gram starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.starts)) + (n - 1) * offsets_to_segment_ids(
            self.first
        )
        size = len(self.starts) + (n - 1) * len(self.first)
        padded_hashes = np.zeros(size + n, np.uint64)
        padded_hashes[positions] = self.hashes()
        ngram_hashes = padded_hashes[:size].copy()
        for offset in range(1, n):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes += padded_hashes[offset : size + offset]
        return mixed(ngram_hashes[positions])


def _build_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    return Words(
        data,
        offsets,
        in_word,
        starts,
        boundaries[1::2],
        np.searchsorted(starts, offsets),
    )


def spaced_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    data, offsets = encode_utf8(pc.ascii_lower(texts))
    return _build_words(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def plain_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase runs of Unicode letters, marks and digits, preserving code point positions."""
    data, offsets = encode_utf8(pc.utf8_lower(texts))
    in_word = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    characters = _pack_uint64(data, lead_offsets, widths)
    separators = [
        packed
        for packed in np.unique(characters).tolist()
        if unicodedata.category(packed.to_bytes(4, "little").decode()[0])[0]
        not in "LMN"
    ]
    is_sep = np.isin(characters, np.array(separators, np.uint64))
    in_word[
        np.repeat(lead_offsets[is_sep], widths[is_sep])
        + lengths_to_positions(widths[is_sep])
    ] = False
    return _build_words(data, offsets, in_word)


def count_words(docs: DataFrame, tokenize: Callable[[pa.Array], Words]) -> DataFrame:
    """Return `(word, count)` over all texts, pre-aggregating in each task before the shuffle."""

    def build_count_batch(words: list[pa.Array]) -> pa.RecordBatch:
        return pa.record_batch(
            pa.chunked_array(words, pa.string()).value_counts().flatten(),
            ["word", "count"],
        )

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in slice_batches(batches):
            buffer.append(tokenize(batch["text"]).strings())
            if sum(map(len, buffer)) >= _WORD_COUNT_BATCH_SIZE:
                yield build_count_batch(buffer)
                buffer = []
        yield build_count_batch(buffer)

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
