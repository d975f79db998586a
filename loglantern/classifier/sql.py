"""DuckDB reference SQL for the deployed model's queries."""

from loglantern.features.sql import (
    BUILD_VOCABULARY,
    IDF,
    TERM_COUNTS,
    TEXT_FIELDS,
    WITH_LABEL,
    record_term_counts_sql,
)
from loglantern.functions.sql import SUSPICIOUS, record_json
from loglantern.schema import ATTACK_FIELDS, json_key


def _scoring_sql(text_expr: str) -> str:
    return f"""
        SELECT *, coalesce(product, 0) + coalesce(intercept, 0) AS score,
               1 / (1 + exp(-score)) AS probability, score > 0 AS flagged
        FROM (SELECT *, (SELECT weight FROM model_terms WHERE term = '(intercept)') AS intercept FROM ({WITH_LABEL}))
        LEFT JOIN (
            SELECT log_id, sum(term_count) AS terms, sum(term_count) FILTER (idf IS NULL) AS unknown_terms,
                   sum(term_count * idf * weight) / nullif(sqrt(sum((term_count * idf) ** 2)), 0) AS product
            FROM ({record_term_counts_sql(text_expr)}) LEFT JOIN model_terms USING (term) GROUP BY 1) USING (log_id)
    """


def _ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


SCORED_LOGS = _scoring_sql(record_json(TEXT_FIELDS))
_SCORED_WITHOUT_ATTACK_FIELDS = _scoring_sql(
    record_json(name for name in TEXT_FIELDS if name not in ATTACK_FIELDS)
)
_SCORED_WITH_SORTED_KEYS = _scoring_sql(
    record_json(sorted(TEXT_FIELDS, key=json_key), keep_nulls=True)
)

_DISPLAY_COLUMNS = "log_id, logged_at, ip_address, method, endpoint, status_code"
_CLASS_NAMES = """
    if(label = 1, 'SUSPICIOUS', 'NORMAL') AS true_label, if(flagged, 'SUSPICIOUS', 'NORMAL') AS predicted_label
"""
_F1 = _ratio_or_zero('2 * "precision" * recall', '"precision" + recall')

SCORE_LOGS = f"SELECT log_id, score, probability, flagged FROM ({SCORED_LOGS})"
MODEL_ROUNDTRIP = SCORE_LOGS
SCORE_ALL_LOGS = (
    f"SELECT {_DISPLAY_COLUMNS}, {_CLASS_NAMES}, probability FROM ({SCORED_LOGS})"
)
WITH_CLASS_NAMES = f"SELECT log_id, {_CLASS_NAMES} FROM ({SCORED_LOGS})"
PREDICTION_TABLE = f"SELECT {_DISPLAY_COLUMNS}, {_CLASS_NAMES} FROM ({SCORED_LOGS})"

PREDICTION_SUMMARY = f"""
    SELECT count(*) AS records, count(*) FILTER (flagged) AS predicted_suspicious,
           count(*) FILTER (NOT flagged) AS predicted_normal, count(*) FILTER (label = 1) AS true_suspicious
    FROM ({SCORED_LOGS})
"""

PREDICTION_DISTRIBUTION = f"""
    SELECT predicted_label, count(log_id) AS records, count(*) FILTER (label = 1) AS true_suspicious
    FROM (VALUES ('SUSPICIOUS', true), ('NORMAL', false)) classes(predicted_label, flagged)
    LEFT JOIN ({SCORED_LOGS}) USING (flagged) GROUP BY 1
"""

CLASSIFICATION_REPORT = f"""
    WITH scored AS MATERIALIZED (SELECT label, flagged::INT AS prediction FROM ({SCORED_LOGS})),
    per_class AS (
        SELECT c::VARCHAR AS report_row,
               coalesce(avg((label = c)::INT) FILTER (prediction = c), 0) AS "precision",
               coalesce(avg((prediction = c)::INT) FILTER (label = c), 0) AS recall,
               {_F1} AS f1, count(*) FILTER (label = c) AS support
        FROM (VALUES (0), (1)) classes(c) LEFT JOIN scored ON c IN (label, prediction) GROUP BY c)
    SELECT * FROM per_class
    UNION ALL SELECT 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM per_class
    UNION ALL SELECT 'weighted', {_ratio_or_zero('sum("precision" * support)', "sum(support)")},
                     {_ratio_or_zero("sum(recall * support)", "sum(support)")}, {_ratio_or_zero("sum(f1 * support)", "sum(support)")},
                     sum(support)::BIGINT FROM per_class
    UNION ALL SELECT 'accuracy', correct, correct, correct, records
              FROM (SELECT coalesce(avg((label = prediction)::INT), 0) AS correct, count(*) AS records FROM scored)
"""

THRESHOLD_SWEEP = f"""
    WITH scored AS MATERIALIZED (SELECT label, probability FROM ({SCORED_LOGS}))
    SELECT *, {_ratio_or_zero("true_positives", "true_positives + false_positives")} AS "precision",
           {_ratio_or_zero("true_positives", "true_positives + false_negatives")} AS recall, {_F1} AS f1
    FROM (SELECT t::INT AS threshold_percent,
                 (SELECT count(*) FROM scored WHERE label = 1 AND probability > t / 100) AS true_positives,
                 (SELECT count(*) FROM scored WHERE label = 0 AND probability > t / 100) AS false_positives,
                 (SELECT count(*) FROM scored WHERE label = 1 AND probability <= t / 100) AS false_negatives,
                 (SELECT count(*) FROM scored WHERE label = 0 AND probability <= t / 100) AS true_negatives
          FROM range(1, 100) thresholds(t))
"""

PROBABILITY_CALIBRATION = f"""
    SELECT least(floor(probability * 10), 9) / 10 AS probability_from, count(*) AS records, {SUSPICIOUS},
           avg(probability) AS mean_probability, avg(label) AS suspicious_share
    FROM ({SCORED_LOGS}) GROUP BY 1
"""

RANKING_QUALITY = f"""
    SELECT count(*) AS records, count(*) FILTER (label = 1) AS positives,
           sum(negatives_up_to - tied_negatives / 2) FILTER (label = 1)
               / nullif(positives * (records - positives), 0) AS roc_auc,
           CASE WHEN positives < records THEN avg(precision_here) FILTER (label = 1) END AS average_precision,
           avg(ln(1 + exp(if(label = 1, -score, score)))) AS log_loss
    FROM (SELECT label, score, sum(1 - label) OVER (ORDER BY round(score, 9)) AS negatives_up_to,
                 sum(1 - label) OVER (PARTITION BY round(score, 9)) AS tied_negatives,
                 avg(label) OVER (ORDER BY round(score, 9) DESC) AS precision_here
          FROM ({SCORED_LOGS}))
"""

FLAG_EXPLANATIONS = f"""
    SELECT log_id, row_number() OVER (PARTITION BY log_id ORDER BY contribution DESC, term)::INT AS place,
           term, contribution
    FROM (SELECT log_id, term, term_count * idf
                     / nullif(sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY log_id)), 0) * weight AS contribution
          FROM ({record_term_counts_sql()}) JOIN model_terms USING (term))
    WHERE contribution > 0 AND log_id IN (SELECT log_id FROM ({SCORED_LOGS}) WHERE flagged)
    QUALIFY place <= 3
"""

DAILY_MODEL_MONITOR = f"""
    SELECT logged_at::DATE AS log_date, count(*) AS records, count(*) FILTER (score > 0) AS flagged, {SUSPICIOUS},
           coalesce(avg(label) FILTER (score > 0), 0) AS "precision",
           coalesce(avg((score > 0)::INT) FILTER (label = 1), 0) AS recall,
           {_ratio_or_zero("sum(unknown_terms)", "sum(terms)")} AS unknown_term_share
    FROM ({SCORED_LOGS}) GROUP BY 1
"""

TOP_FLAGGED_ADDRESSES = f"""
    SELECT log_date, ip_address,
           row_number() OVER (PARTITION BY log_date ORDER BY flagged DESC, ip_address)::INT AS place,
           flagged, records, ip_address IN (SELECT ip_address FROM ip_watchlist) AS watchlisted
    FROM (SELECT logged_at::DATE AS log_date, ip_address, count(*) FILTER (score > 0) AS flagged, count(*) AS records
          FROM ({SCORED_LOGS}) WHERE logged_at IS NOT NULL AND ip_address IS NOT NULL GROUP BY 1, 2)
    WHERE flagged > 0 QUALIFY place <= 10
"""

RECALL_BY_PATTERN = f"""
    SELECT seeing.suspicious_pattern, count(*) AS records,
           count(*) FILTER (seeing.flagged) AS flagged, avg(seeing.flagged::INT) AS recall,
           count(*) FILTER (blind.flagged) AS blind_flagged, avg(blind.flagged::INT) AS blind_recall
    FROM ({SCORED_LOGS}) seeing JOIN ({_SCORED_WITHOUT_ATTACK_FIELDS}) blind USING (log_id) WHERE seeing.label = 1 GROUP BY 1
"""

SCORING_TEXT_SKEW = f"""
    SELECT trained.label, trained.flagged AS flagged_as_trained, by_key.flagged AS flagged_as_sorted,
           count(*) AS records
    FROM ({SCORED_LOGS}) trained JOIN ({_SCORED_WITH_SORTED_KEYS}) by_key USING (log_id) GROUP BY ALL
"""

VOCABULARY_DRIFT = f"""
    SELECT term, status, doc_count, {IDF} AS current_idf, deployed_idf
    FROM (SELECT term, CASE WHEN idf IS NULL THEN 'new' WHEN fresh THEN 'kept' ELSE 'dropped' END AS status,
                 coalesce(doc_count, 0) AS doc_count, idf AS deployed_idf
          FROM (SELECT term, true AS fresh FROM ({BUILD_VOCABULARY}))
          FULL JOIN (FROM model_terms WHERE term <> '(intercept)') USING (term) LEFT JOIN ({TERM_COUNTS}) USING (term))
"""

BLOCKING_IMPACT = f"""
    WITH RECURSIVE placed AS MATERIALIZED (
        SELECT ip_address, logged_at, user_name, label, flagged,
               row_number() OVER (PARTITION BY ip_address ORDER BY logged_at, log_id) AS place
        FROM ({SCORED_LOGS}) WHERE ip_address IS NOT NULL AND logged_at IS NOT NULL),
    starts AS (
        SELECT ip_address, min(logged_at) AS logged_at, min(place) AS place FROM placed WHERE flagged GROUP BY 1
        UNION ALL
        SELECT p.ip_address, min(p.logged_at), min(p.place)
        FROM starts s JOIN placed p ON p.ip_address = s.ip_address AND p.logged_at >= s.logged_at + INTERVAL 1 HOUR
        WHERE p.flagged GROUP BY 1)
    SELECT ip_address, count(*) FILTER (opens) AS blocks, count(*) FILTER (blocked AND label = 1) AS blocked_suspicious,
           count(*) FILTER (blocked AND label = 0) AS blocked_normal,
           count(DISTINCT user_name) FILTER (blocked AND label = 0) AS users_hit,
           count(*) FILTER (NOT blocked AND label = 1) AS passed_suspicious
    FROM (SELECT p.*, p.place = s.place AS opens,
                 coalesce(p.place > s.place AND p.logged_at < s.logged_at + INTERVAL 1 HOUR, false) AS blocked
          FROM placed p ASOF LEFT JOIN starts s ON p.ip_address = s.ip_address AND p.place >= s.place)
    GROUP BY 1 HAVING blocks > 0
"""
