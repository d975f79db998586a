"""Detect secrets by matching known formats and scoring values in credential contexts by guess cost.

Context alone produces false positives, such as `password is required` and `token: ********`. Each value
is therefore segmented to model a dictionary attack, using common passwords and the most frequent corpus
words as the dictionary. Values that are just an ordinary word or filler are ignored. The rest are reported
as `strong`, typical of generated keys, or `weak`, typical of human-chosen passwords.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.llm import guess_cost
from loglantern.llm.frames import Batches, sanitized_text
from loglantern.llm.words import plain_words, count_words
from loglantern.plans.sizing import ensure_parallelism

FORMAT_KINDS = ("assign", "access", "hex")
STRONG, WEAK = "strong", "weak"
KINDS = (*FORMAT_KINDS, STRONG, WEAK)

# Top entries from published lists of the most common passwords.
COMMON_PASSWORDS = """123456 password 12345678 qwerty abc123 letmein monkey dragon iloveyou admin welcome login
    football baseball master sunshine princess shadow superman trustno1 hunter starwars whatever secret""".split()

# Maps each kind to (vectorized prefilter, full pattern, minimum capture group length).
_FORMATS = {
    "assign": (
        "(?i)passw|secret|token|api_?key",
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.I | re.A,
        ),
        6,
    ),
    "access": ("AKIA", re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": ("[0-9a-f]{24}", re.compile("([0-9a-f]{24,})"), 24),
}

_CONTEXT_PREFILTER = "(?i)pass|pwd|secret|token|credential|key|bearer|://"
_CREDENTIAL_KEYWORD_PATTERN = "(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|auth|private|secret)[_-]?key)"
_CONTEXT_PREFIXES = (
    rf"""{_CREDENTIAL_KEYWORD_PATTERN}["']?[ \t]*+(?::=|=>|[:=])[ \t]*+""",
    r"\bpass(?:word|phrase|code) (?:is|was):? ",
    rf"--{_CREDENTIAL_KEYWORD_PATTERN} ",
    r"authorization: (?:bearer|basic) ",
)
_CONTEXT_PATTERN = re.compile(
    rf"""(?:{"|".join(_CONTEXT_PREFIXES)})(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;]))|://[^\s/:@]++:([^\s/@]++)@""",
    re.I | re.A,
)
# Variables, template placeholders and function calls reference a secret without exposing it.
_REFERENCE_PATTERN = re.compile(
    r"\$[A-Z_]+|\$?\{.*\}|<.*>|%\w+%|[a-z_.]+(?:[(\[]|\(\w*\))"
)
_MIN_VALUE_LENGTH = 4

_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "log10_guesses": pa.float64(),
        "segments": pa.list_(pa.string()),
    }
)
_SCHEMA = (
    "doc_id long, "
    "spans array<struct<start: long, end: long, kind: string, log10_guesses: double, segments: array<string>>>"
)


def get_most_common_words(docs: DataFrame, max_words: int = 30_000) -> list[str]:
    """Return the top `max_words` corpus words that could be part of a password, by descending frequency."""
    lengths = guess_cost.WORD_LENGTHS
    word_counts = count_words(ensure_parallelism(docs.select("text")), plain_words)
    word_counts = word_counts.filter(
        F.col("word").rlike(rf"^\p{{L}}{{{lengths[0]},{lengths[-1]}}}$")
        & (F.col("count") > 1)
    )
    return (
        word_counts.orderBy(F.desc("count"), "word")
        .limit(max_words)
        .toArrow()["word"]
        .to_pylist()
    )


@dataclass(frozen=True)
class _Scanner:
    ranks: dict[str, int]
    strong_from: float

    def scan(self, batches: Batches) -> Batches:
        for batch in batches:
            spans_by_row = [[] for _ in range(len(batch))]
            for kind, (prefilter, pattern, min_length) in _FORMATS.items():
                for row, text in self._texts_with(batch, prefilter):
                    matches = (
                        match
                        for match in pattern.finditer(text)
                        if len(match[1]) >= min_length
                    )
                    spans_by_row[row] += [
                        (*match.span(), kind, None, None) for match in matches
                    ]
            for row, text in self._texts_with(batch, _CONTEXT_PREFILTER):
                spans_by_row[row] += self._credentials(text)
            sorted_spans = [
                sorted(spans, key=lambda span: span[0]) for spans in spans_by_row
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(sorted_spans, pa.list_(_SPAN_TYPE)),
                }
            )

    @staticmethod
    def _texts_with(batch: pa.RecordBatch, prefilter: str) -> Iterator[tuple[int, str]]:
        matching_rows = pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], prefilter)
        )
        return ((row, batch["text"][row].as_py()) for row in matching_rows.to_pylist())

    def _credentials(self, text: str) -> Iterator[tuple]:
        for match in _CONTEXT_PATTERN.finditer(text):
            value = match[match.lastindex]
            if len(value) < _MIN_VALUE_LENGTH or _REFERENCE_PATTERN.fullmatch(value):
                continue
            segments = guess_cost.find_min_cost_segmentation(value, self.ranks)
            if not self._is_filler(value, segments):
                cost = guess_cost.total_cost(segments)
                kind = STRONG if cost >= self.strong_from else WEAK
                yield *match.span(match.lastindex), kind, cost, [
                    segment.kind for segment in segments
                ]

    def _is_filler(self, value: str, segments: list[guess_cost.Segment]) -> bool:
        """Return whether a value is empty, one ordinary word or one repeated letter, ignoring surrounding punctuation."""
        parts = [
            (segment.kind, value[segment.start : segment.end].lower())
            for segment in segments
        ]
        match [(kind, part) for kind, part in parts if any(map(str.isalnum, part))]:
            case []:
                return True
            case [(guess_cost.WORD, word)]:
                return self.ranks.get(word, 0) > len(COMMON_PASSWORDS)
            case [(guess_cost.REPEAT, run)]:
                return len(set(run)) == 1 and run.isalpha()
        return False


def find_secrets(
    docs: DataFrame,
    dictionary: Sequence[str] | None = None,
    strong_threshold: float = 10.0,
) -> DataFrame:
    """Return `(doc_id, spans)` for every row, in a single pass with no shuffle once the dictionary is built.

    Spans are `(start, end, kind, log10_guesses, segments)`, sorted by start and then in `KINDS` order. Offsets
    are in code points, end-exclusive. Known-format spans cover the full match. Context-based spans cover only
    the value, which is strong if its log10 guess count is at least `strong_threshold`. `dictionary` lists
    words in rank order and defaults to the result of `get_most_common_words`.

    Null or empty texts have no spans. IDs are passed through, including nulls and duplicates. Texts and values
    are never truncated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    words = dict.fromkeys(
        [
            *COMMON_PASSWORDS,
            *(get_most_common_words(docs) if dictionary is None else dictionary),
        ]
    )
    scanner = _Scanner(
        {word: rank for rank, word in enumerate(words, 1)}, strong_threshold
    )
    return ensure_parallelism(
        docs.select(F.col("doc_id").cast("long"), sanitized_text())
    ).mapInArrow(scanner.scan, _SCHEMA)
