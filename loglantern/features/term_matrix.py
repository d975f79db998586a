"""Build a sparse document-term matrix from an Arrow batch of texts. Runs on executors.

Produces the same terms as the row-wise expressions in `features.text`. Counting and weighting terms
row by row builds and hashes about a hundred strings per record. Here each distinct token and bigram
is built once per batch and the rest is integer arithmetic, which is much faster.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\p{L}\p{N}]"
# Lowercases ASCII letters and replaces ASCII separators with spaces; non-ASCII bytes are unchanged.
_FOLD_ASCII = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256))).lower()


class Tokens(NamedTuple):
    """Dictionary-encoded tokens. Text `n` spans the next `sizes[n]` entries of `codes`, which index into `words`."""

    words: pa.Array
    sizes: np.ndarray
    codes: np.ndarray


class TermOccurrences(NamedTuple):
    """Term occurrences in `row_count` texts. Occurrence `n` is the term `terms[codes[n]]` in text `rows[n]`."""

    terms: pa.Array
    rows: np.ndarray
    codes: np.ndarray
    row_count: int


class TfidfMatrix(NamedTuple):
    """A sparse TF-IDF matrix in COO format, sorted by row and vocabulary index, with per-row scale factors."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    values: np.ndarray
    row_scales: np.ndarray

    def row_sums(self, cell_values: np.ndarray) -> np.ndarray:
        """Sum the given per-cell values by row."""
        return np.bincount(self.rows, cell_values, len(self.row_scales)).astype(
            cell_values.dtype
        )

    def row_lists(
        self,
        selection: np.ndarray | slice = slice(None),
        **fields: np.ndarray | pa.Array
    ) -> pa.ListArray:
        """Build a list of structs for each row from `fields`, which hold one value per selected cell."""
        offsets = np.searchsorted(
            self.rows[selection], np.arange(len(self.row_scales) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
        )


def _needs_unicode_rules(texts: pa.Array) -> pa.Array:
    """Flag texts containing a non-ASCII character that is a separator or changes when lowercased."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    positions = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[positions].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    characters = list(map(chr, pc.unique(code_points).to_pylist()))
    separator_mask = pc.match_substring_regex(
        pa.array(characters, pa.string()), _NON_ASCII_SEPARATOR
    ).to_pylist()
    to_normalize = [
        ord(char)
        for char, is_sep in zip(characters, separator_mask)
        if is_sep or char != char.lower()
    ]
    starts = positions[data[positions] >= 0xC0][np.isin(code_points, to_normalize)]
    return pa.array(np.diff(np.searchsorted(starts, offsets - offsets[0])) > 0)


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercased runs of word characters."""
    texts = texts.cast(pa.string()).fill_null("")
    unicode_mask = _needs_unicode_rules(texts)
    lowered = pa.array(
        map(str.lower, texts.filter(unicode_mask).to_numpy(zero_copy_only=False)),
        pa.string(),
    )
    texts = pc.replace_with_mask(
        texts,
        unicode_mask,
        pc.replace_substring_regex(lowered, _NON_ASCII_SEPARATOR, " "),
    )
    _, offsets, data = texts.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(_FOLD_ASCII))
    return pc.ascii_split_whitespace(
        pa.StringArray.from_buffers(
            len(texts), offsets, normalized, offset=texts.offset
        )
    )


def _int_dtype_for(limit: int) -> type:
    """Return an integer dtype that fits values below `limit`. Narrower types sort and hash faster."""
    return np.int32 if limit < 1 << 31 else np.int64


def tokenize_texts(texts: pa.Array, stop_words: Sequence[str]) -> Tokens:
    """Tokenize the texts and remove stop words, preserving token order.

    No token spans a comma and records share many fields, so each distinct comma-separated segment is tokenized once.
    """
    segment_lists = pc.split_pattern(texts.cast(pa.string()).fill_null(""), ",")
    segments = segment_lists.flatten().dictionary_encode()
    words, sizes, codes = _tokenize(segments.dictionary, stop_words)
    segment_ids = segments.indices.to_numpy()
    lengths = sizes.take(segment_ids)
    ends = np.cumsum(lengths)
    indices = np.repeat(np.cumsum(sizes).take(segment_ids) - ends, lengths)
    indices += np.arange(len(indices))
    return Tokens(
        words,
        np.diff(np.append(0, ends)[segment_lists.offsets.to_numpy()]).astype(np.int32),
        codes.take(indices),
    )


def _tokenize(texts: pa.Array, stop_words: Sequence[str]) -> Tokens:
    word_lists = _split_words(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = encoded.dictionary
    codes = encoded.indices.to_numpy()
    is_valid = pc.and_not(
        pc.greater(pc.utf8_length(words), 1),
        pc.is_in(words, pa.array(stop_words, pa.string())),
    )
    keep_mask = is_valid.to_numpy(zero_copy_only=False).take(codes)
    offsets = word_lists.offsets.to_numpy()
    sizes = np.diff(offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets))
    return Tokens(
        words,
        sizes.astype(np.int32),
        codes.astype(np.min_scalar_type(len(words)))[keep_mask],
    )


def with_bigrams(tokens: Tokens) -> TermOccurrences:
    """Return the unigram and bigram occurrences for the given tokens."""
    words, sizes, codes = tokens
    has_previous = np.ones(len(codes) + 1, bool)
    has_previous[np.cumsum(sizes)] = False
    bigrams = (
        codes[:-1].astype(_int_dtype_for(len(words) ** 2)) * len(words) + codes[1:]
    )
    bigrams = pa.array(bigrams[has_previous[1:-1]]).dictionary_encode()
    left_codes, right_codes = np.divmod(bigrams.dictionary.to_numpy(), len(words))
    return TermOccurrences(
        pa.concat_arrays(
            [
                words,
                pc.binary_join_element_wise(
                    words.take(left_codes), words.take(right_codes), " "
                ),
            ]
        ),
        np.repeat(
            np.tile(np.arange(len(sizes), dtype=np.int32), 2),
            np.append(sizes, np.maximum(sizes - 1, 0)),
        ),
        np.concatenate(
            [codes, len(words) + bigrams.indices.to_numpy()], dtype=np.int32
        ),
        len(sizes),
    )


def extract_terms(texts: pa.Array, stop_words: Sequence[str]) -> TermOccurrences:
    """Extract unigrams and bigrams from the texts after removing stop words."""
    return with_bigrams(tokenize_texts(texts, stop_words))


def count_cells(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct `(row, column)` pairs and their counts."""
    cells, column_bits, duplicate_indices = _sorted_cells(rows, columns)
    cells = np.delete(cells, duplicate_indices)
    counts = np.ones(len(cells), np.int64)
    np.add.at(counts, duplicate_indices - np.arange(1, len(duplicate_indices) + 1), 1)
    return (
        (cells >> column_bits).astype(np.int64),
        (cells & ((1 << column_bits) - 1)).astype(np.int64),
        counts,
    )


def sorted_columns(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the column indices sorted by `(row, column)`."""
    cells, column_bits, _ = _sorted_cells(rows, columns)
    return (cells & ((1 << column_bits) - 1)).astype(np.intp)


def duplicate_cell_columns(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the column indices of duplicate `(row, column)` pairs, excluding each pair's first occurrence."""
    cells, column_bits, duplicate_indices = _sorted_cells(rows, columns)
    return cells[duplicate_indices] & ((1 << column_bits) - 1)


def _sorted_cells(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, int, np.ndarray]:
    """Return the sorted bit-packed pairs, the number of low bits holding the column, and the indices of duplicates."""
    column_bits = int(columns.max(initial=0)).bit_length()
    cells = rows.astype(_int_dtype_for((int(rows.max(initial=0)) + 1) << column_bits))
    cells <<= column_bits
    cells |= columns
    cells.sort()
    return cells, column_bits, np.flatnonzero(cells[1:] == cells[:-1]) + 1


def count_vocabulary_cells(
    occurrences: TermOccurrences, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply `count_cells` to in-vocabulary occurrences, using each term's index in `terms` as its column."""
    term_indices = (
        pc.index_in(occurrences.terms, terms)
        .fill_null(-1)
        .take(occurrences.codes)
        .to_numpy()
    )
    in_vocabulary = term_indices >= 0
    return count_cells(occurrences.rows[in_vocabulary], term_indices[in_vocabulary])


def row_norms(rows: np.ndarray, values: np.ndarray, row_count: int) -> np.ndarray:
    """Return the L2 norm of each row, or 1 for an all-zero row."""
    norms = np.sqrt(np.bincount(rows, values * values, row_count))
    norms[norms == 0] = 1
    return norms


def tfidf(
    occurrences: TermOccurrences, terms: pa.Array, idf: np.ndarray
) -> TfidfMatrix:
    """Compute count times IDF for each vocabulary term and L2-normalize every nonzero row."""
    rows, columns, counts = count_vocabulary_cells(occurrences, terms)
    values = counts * idf[columns]
    norms = row_norms(rows, values, occurrences.row_count)
    return TfidfMatrix(rows, columns, counts, values / norms[rows], 1 / norms)
