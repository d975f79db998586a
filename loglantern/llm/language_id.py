"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. An SVM for two
related languages only has to learn what distinguishes them, and the hierarchy needs far fewer SVMs than
one per language pair. Each SVM is trained independently on an executor.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.errors import InputError
from loglantern.llm.frames import Batches, sanitized_text
from loglantern.llm.words import slice_batches, offsets_to_segment_ids, plain_words
from loglantern.operators.ranking import top_k_per_group
from loglantern.plans.sizing import collect_bounded, ensure_parallelism
from loglantern.sources.tables import local_table

UNDETERMINED = "und"

# ISO 639-1 codes by language family.
_FAMILY_MEMBERS = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Dravidian": "kn ml ta te",
    "Germanic": "af da de en fy is nb nl nn no sv",
    "Indo-Aryan": "bn gu hi mr ne pa ur",
    "Iranian": "fa ku ps tg",
    "Malayo-Polynesian": "id jv ms su tl",
    "Romance": "ca es fr gl it pt ro",
    "Semitic": "am ar he mt",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tr tt uz",
    "Uralic": "et fi hu",
}
FAMILIES = {
    language: family
    for family, members in _FAMILY_MEMBERS.items()
    for language in members.split()
}

_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
# An odd 32-bit multiplier for each n-gram length.
_HASH_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_ROWS_PER_SLICE = 128
_MAX_SVMS = 2048
_LETTER_PATTERN = r"\p{L}"
# Sigmoid slope, chosen so that a text on an SVM's margin gets a confidence of 0.98.
_STEEPNESS = 4


def _hash_ngrams(byte_windows: np.ndarray, ngram_size: int) -> np.ndarray:
    return (
        (byte_windows & np.uint32((1 << 8 * ngram_size) - 1))
        * np.uint32(_HASH_MULTIPLIERS[ngram_size])
    ) >> (32 - _FEATURE_BITS)


def compute_ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return the L2-normalized square roots of each text's hashed n-gram counts."""
    # Prefix each text with three spaces so that n-grams never mix bytes from adjacent texts.
    words = plain_words(pc.binary_join_element_wise("   ", texts.cast(pa.string()), ""))
    letters = np.full(len(words.data) + 3, 0x20, np.uint8)
    np.copyto(letters[:-3], words.data, where=words.in_word & (words.data > ord("9")))
    byte_windows = np.ndarray(len(words.data), "<u4", letters, strides=1).copy()
    row_offsets = offsets_to_segment_ids(words.text_offsets) << _FEATURE_BITS
    counts = np.zeros((len(texts), _NUM_FEATURES), np.float32)
    for ngram_size in _HASH_MULTIPLIERS:
        counts += np.bincount(
            row_offsets + _hash_ngrams(byte_windows, ngram_size), minlength=counts.size
        ).reshape(counts.shape)
        counts[:, _hash_ngrams(np.frombuffer(b"    ", "<u4"), ngram_size)] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float, tolerance: float = 0.01
) -> np.ndarray:
    """Return the weights that minimize `|w|^2 / 2 + cost * sum(max(0, 1 - label * dot(w, x))^2)`.

    Runs dual coordinate descent (Hsieh et al., 2008) until no example's projected gradient exceeds `tolerance`.
    """
    weights = np.zeros(features.shape[1], features.dtype)
    dual_coefs = [0.0] * len(features)
    ridge = 0.5 / cost
    hessian_diag = (np.einsum("ij,ij->i", features, features) + ridge).tolist()
    rng = np.random.default_rng(0)
    max_gradient = np.inf
    labels = labels.tolist()
    while max_gradient > tolerance:
        max_gradient = 0.0
        for i in rng.permutation(len(features)).tolist():
            gradient = (
                labels[i] * float(features[i] @ weights) - 1 + ridge * dual_coefs[i]
            )
            if step := max(-dual_coefs[i], -gradient / hessian_diag[i]):
                dual_coefs[i] += step
                weights += step * labels[i] * features[i]
                max_gradient = max(max_gradient, abs(gradient))
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Class labels and one SVM weight vector per class pair, in `itertools.combinations` order."""

    classes: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each row, the index of the class with the largest minimum margin and that margin's confidence.

        A class that wins all of its pairwise comparisons is always selected.
        """
        min_margins = np.full((len(self.classes), len(features)), np.inf)
        for (i, j), margin in zip(
            combinations(range(len(self.classes)), 2), self.weights @ features.T
        ):
            min_margins[i], min_margins[j] = np.minimum(
                min_margins[i], margin
            ), np.minimum(min_margins[j], -margin)
        return min_margins.argmax(axis=0), 0.5 + 0.5 * np.tanh(
            _STEEPNESS / 2 * min_margins.max(axis=0)
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A two-stage model with a family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: list[OneVsOneClassifier]

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Predict `(doc_id, family, lang_pred, score)` for each row from its full text alone; scoring needs no shuffle.

        Scores range from 0 to 1. Null texts and texts without letters are labeled `und` with score 0, as are
        all texts if the model has no languages. Ids pass through, including nulls and duplicates. Ties go to
        the first class by name. Other columns are ignored, and empty input produces an empty result.
        """
        texts_df = ensure_parallelism(
            docs_df.select(F.col("doc_id").cast("long"), sanitized_text())
        )
        return texts_df.mapInArrow(
            self._predict, "doc_id long, family string, lang_pred string, score double"
        )

    def _predict(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_rows=_ROWS_PER_SLICE):
            labels, scores = np.full((2, len(batch)), UNDETERMINED, object), np.zeros(
                len(batch)
            )
            if self.languages:
                features = compute_ngram_profiles(batch["text"])
                has_letters = np.asarray(
                    pc.match_substring_regex(batch["text"], _LETTER_PATTERN)
                )
                family_ids, family_scores = self.families.decide(features)
                for family_id, classifier in enumerate(self.languages):
                    rows = np.flatnonzero(has_letters & (family_ids == family_id))
                    language_ids, language_scores = classifier.decide(features[rows])
                    labels[0, rows] = self.families.classes[family_id]
                    labels[1, rows] = np.array(classifier.classes, object)[language_ids]
                    scores[rows] = family_scores[rows] * language_scores
            columns = [
                batch["doc_id"],
                *(pa.array(column, pa.string()) for column in labels),
                scores,
            ]
            yield pa.record_batch(columns, ["doc_id", "family", "lang_pred", "score"])


def _sample_per_language(
    labeled_df: DataFrame, language_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample distinct texts per language, ranked in hash order in `place`; rows are prefiltered to limit the shuffle."""
    sampling_rates = [
        (language, 2 * sample_size / count)
        for language, count in language_counts.items()
    ]
    sampling_rates = F.broadcast(
        local_table(labeled_df.sparkSession, sampling_rates, "lang string, rate double")
    )
    sampled_df = labeled_df.join(sampling_rates, "lang").filter(
        F.pmod("draw", F.lit(1 << 53)) < F.col("rate") * (1 << 53)
    )
    return top_k_per_group(
        sampled_df.distinct(), ["lang"], [F.col("draw")], sample_size
    )


def train_language_identifier(
    docs_df: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    examples_per_class: int = 1000,
    cost: float = 4.0,
) -> LanguageIdentifier:
    """Train on rows with a non-null `lang` and at least one letter in `text`; duplicate texts count once.

    Each class of an SVM is trained on a random sample of at most `examples_per_class` full texts, split evenly
    across its languages. A language missing from `families` is treated as its own family.
    """
    labeled_df = docs_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    labeled_df = labeled_df.select(
        "lang", sanitized_text(), F.xxhash64("text").alias("draw")
    )
    language_counts = labeled_df.groupBy("lang").agg(F.approx_count_distinct("draw"))
    language_counts = dict(collect_bounded(language_counts, _MAX_SVMS, "languages"))
    languages_by_family = {}
    for family, language in sorted(
        (families.get(language, language), language) for language in language_counts
    ):
        languages_by_family.setdefault(family, []).append(language)

    classifier_specs = [languages_by_family] + [
        {language: [language] for language in languages}
        for languages in languages_by_family.values()
    ]
    class_pairs = [
        class_pair
        for classes in classifier_specs
        for class_pair in combinations(classes.values(), 2)
    ]
    if len(class_pairs) > _MAX_SVMS:
        raise InputError(
            f"These languages need more than {_MAX_SVMS} machines; put more of them into families."
        )
    svm_assignments = [
        (language, svm_id, label, max(examples_per_class // len(languages), 1))
        for svm_id, class_pair in enumerate(class_pairs)
        for label, languages in zip((1, -1), class_pair)
        for language in languages
    ]

    def fit_svm(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("draw", "ascending"), ("side", "ascending")])
        batches = slice_batches(iter(rows.to_batches()), max_rows=_ROWS_PER_SLICE)
        features = np.concatenate(
            [compute_ngram_profiles(batch["text"]) for batch in batches]
        )
        svm_weights = fit_linear_svm(features, rows["side"].to_numpy(), cost)
        return pa.table(
            {"machine": rows["machine"][:1], "weights": [svm_weights.tobytes()]}
        )

    svm_assignments = F.broadcast(
        local_table(
            docs_df.sparkSession,
            svm_assignments,
            "lang string, machine int, side int, quota int",
        )
    )
    training_df = (
        _sample_per_language(labeled_df, language_counts, examples_per_class)
        .join(svm_assignments, "lang")
        .filter("place <= quota")
    )
    weights = np.zeros((len(class_pairs), _NUM_FEATURES), np.float32)
    for svm_id, svm_weights in (
        training_df.groupBy("machine")
        .applyInArrow(fit_svm, "machine int, weights binary")
        .collect()
    ):
        weights[svm_id] = np.frombuffer(svm_weights, np.float32)
    weight_matrices = np.split(
        weights,
        np.cumsum(
            [len(classes) * (len(classes) - 1) // 2 for classes in classifier_specs]
        ),
    )
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(list(classes), matrix)
        for classes, matrix in zip(classifier_specs, weight_matrices)
    )
    return LanguageIdentifier(family_classifier, language_classifiers)
