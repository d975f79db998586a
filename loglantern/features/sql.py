"""DuckDB reference SQL for the text and feature queries."""

from loglantern.functions.sql import record_json
from loglantern.schema import RECORD_FIELDS

TEXT_FIELDS = tuple(name for name in RECORD_FIELDS if name != "label")

WITH_LABEL = (
    "SELECT * REPLACE (coalesce(label = 1, false)::INT AS label) FROM request_logs"
)
DROP_LABEL = "SELECT * EXCLUDE (label) FROM request_logs"
RECORD_TEXT = (
    f"SELECT log_id, label, {record_json(TEXT_FIELDS)} AS text FROM ({WITH_LABEL})"
)


def _clean_text_sql(text_expr: str) -> str:
    without_punctuation = (
        rf"""regexp_replace({text_expr}, '[|={{}}\[\]:,"]', ' ', 'g')"""
    )
    return rf"trim(lower(regexp_replace({without_punctuation}, '[\s\x85\p{{Z}}]+', ' ', 'g')), ' ')"


_WITHOUT_APOSTROPHES = "replace(text, '''', ' ')"

CLEAN_TEXT = f"""
    SELECT log_id, {_clean_text_sql("text")} AS training_text, {_clean_text_sql(_WITHOUT_APOSTROPHES)} AS scoring_text
    FROM ({RECORD_TEXT})
"""


def _with_bigrams(tokens: str) -> str:
    return f"{tokens} || list_transform({tokens}[2:], lambda token, i: {tokens}[i] || ' ' || token)"


def term_lists_sql(text_expr: str = record_json(TEXT_FIELDS)) -> str:
    """Build SQL that extracts each record's `tokens`, `kept_tokens` and `terms` from `text_expr`."""
    return rf"""
        SELECT *, {_with_bigrams("kept_tokens")} AS terms
        FROM (SELECT log_id, tokens, list_filter(tokens, lambda token: NOT list_contains(stops, token)) AS kept_tokens
              FROM (SELECT log_id, regexp_extract_all(lower({text_expr}), '[\p{{L}}\p{{N}}_]{{2,}}') AS tokens,
                           (SELECT coalesce(list(word), []) FROM stop_words) AS stops
                    FROM request_logs))
    """


def record_term_counts_sql(text_expr: str = record_json(TEXT_FIELDS)) -> str:
    """Build SQL that returns one `(log_id, term, term_count)` row per record and term."""
    return f"""
        SELECT log_id, term, count(*) AS term_count
        FROM (SELECT log_id, unnest(terms) AS term FROM ({term_lists_sql(text_expr)})) GROUP BY 1, 2
    """


TOKENIZE = f"SELECT log_id, tokens FROM ({term_lists_sql()})"
REMOVE_STOP_WORDS = f"SELECT log_id, kept_tokens FROM ({term_lists_sql()})"
NGRAM_TERMS = f"SELECT log_id, {_with_bigrams('tokens')} AS terms FROM ({TOKENIZE})"
RECORD_TERMS = f"SELECT log_id, tokens, terms FROM ({term_lists_sql()})"

IDF = "ln((1 + (SELECT count(*) FROM request_logs)) / (1 + doc_count)) + 1"
TERM_COUNTS = f"""
    SELECT term, sum(term_count)::BIGINT AS total_count, count(*) AS doc_count FROM ({record_term_counts_sql()}) GROUP BY 1
"""

BUILD_VOCABULARY = f"{TERM_COUNTS} ORDER BY total_count DESC, term LIMIT 4000"

VOCABULARY_IDF = f"""
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, total_count, doc_count, {IDF} AS idf
    FROM ({BUILD_VOCABULARY})
"""

IDF_WEIGHTS = f"SELECT term, idf FROM ({VOCABULARY_IDF})"

TFIDF_FEATURES = f"""
    SELECT log_id, term, term_count,
           term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY log_id)) AS weight
    FROM ({record_term_counts_sql()}) JOIN ({VOCABULARY_IDF}) USING (term)
"""

LABEL_LEAK_AUDIT = f"""
    SELECT term, suspicious_records, normal_records, suspicious_records / class_size AS coverage,
           suspicious_records / (suspicious_records + normal_records) AS purity
    FROM (SELECT term, count(*) FILTER (label = 1) AS suspicious_records, count(*) FILTER (label = 0) AS normal_records,
                 (SELECT count(*) FROM request_logs WHERE label = 1) AS class_size
          FROM ({record_term_counts_sql()}) JOIN ({WITH_LABEL}) USING (log_id) GROUP BY 1)
    WHERE class_size > 0 AND 100 * suspicious_records >= class_size
"""
