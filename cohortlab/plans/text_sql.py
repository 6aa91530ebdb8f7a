"""The text queries in DuckDB SQL, written for clarity rather than for scale."""

# DuckDB lowercases each character independently, so apply two Unicode special casing rules first:
# dotted capital I keeps its dot, and sigma takes its final form at the end of a word.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’"
_FINAL_SIGMA_PATTERN = (
    rf"([{_CASED}][{_IGNORABLE}]*)Σ([{_IGNORABLE}]*(?:[^{_CASED}{_IGNORABLE}]|$))"
)
_REPLACE_DOTTED_I = "replace(text, 'İ', 'i' || chr(775))"
_LOWER = rf"lower(regexp_replace({_REPLACE_DOTTED_I}, '{_FINAL_SIGMA_PATTERN}', '\1ς\2', 'g'))"
_TOKENS = rf"coalesce(regexp_extract_all({_LOWER}, '[\pL\pN_]{{2,}}'), [])"


def _model(table: str, id_column: str, label: str) -> str:
    """Build the Naive Bayes CTEs, including per-text and per-class term counts and class totals."""
    return f"""
texts AS (SELECT {id_column} AS id, {label} AS label, {_TOKENS} AS tokens FROM {table}),
cells AS (
    SELECT id, label, term, count(*) AS n
    FROM (SELECT id, label, unnest(tokens) AS term FROM texts) GROUP BY ALL
),
counts AS (SELECT label, term, sum(n)::BIGINT AS n FROM cells WHERE label IS NOT NULL GROUP BY ALL),
vocabulary AS (SELECT DISTINCT term FROM counts),
classes AS (
    SELECT label, count(*) AS n_texts, sum(len(tokens)) AS n_tokens,
           sum(count(*)) OVER () AS all_texts, (SELECT count(*) FROM vocabulary) AS v
    FROM texts WHERE label IS NOT NULL GROUP BY label
),
model AS (
    SELECT label, term, coalesce(n, 0) AS n_occurrences,
           ln((n_occurrences + 1) / (n_tokens + v)) AS log_likelihood,
           ln(n_texts / all_texts) AS log_prior
    FROM (SELECT term, unnest((SELECT list(label) FROM classes)) AS label FROM vocabulary)
    JOIN classes USING (label) LEFT JOIN counts USING (label, term)
),
options AS (
    SELECT id, label AS own_label, len(tokens) AS own_tokens,
           unnest((SELECT list(label) FROM classes)) AS label
    FROM texts
)"""


_PREDICTIONS_CTE = """
posteriors AS (
    SELECT *, exp(log_score - best) / sum(exp(log_score - best)) OVER per_text AS probability
    FROM (SELECT *, max(log_score) OVER (PARTITION BY id, alpha) AS best FROM scores)
    WINDOW per_text AS (PARTITION BY id, alpha)
),
verdicts AS (
    SELECT * FROM posteriors WHERE log_score >= best - 1e-9
    QUALIFY row_number() OVER (PARTITION BY id, alpha ORDER BY label) = 1
)"""

_SPAM_MODEL_CTE = _model("messages", "message_id", "label")

_NEW_MESSAGES_CTE = f"""{_SPAM_MODEL_CTE},
evidence AS (
    SELECT id, model.label, sum(n * log_likelihood) AS evidence
    FROM cells JOIN model USING (term) WHERE cells.label IS NULL GROUP BY ALL
),
scores AS (
    SELECT id, label, 1 AS alpha, ln(n_texts / all_texts) + coalesce(evidence, 0) AS log_score
    FROM options JOIN classes USING (label) LEFT JOIN evidence USING (id, label)
    WHERE own_label IS NULL
), {_PREDICTIONS_CTE}"""


def _leave_one_out_cte(alphas: str) -> str:
    """Build the CTEs that compute each text's leave-one-out scores for each smoothing value."""
    return f"""
rest AS (
    SELECT id, label, own_label, v, (label IS NOT DISTINCT FROM own_label)::INT AS own,
           (n_texts - own) / (all_texts - (own_label IS NOT NULL)::INT) AS prior,
           n_tokens - own * own_tokens AS size, unnest([{alphas}]::DOUBLE[]) AS alpha
    FROM options JOIN classes USING (label) WHERE n_texts > own
),
evidence AS (
    SELECT id, rest.label, alpha,
           sum(n * ln((n_occurrences - own * n + alpha) / (size + alpha * v))) AS evidence
    FROM rest JOIN cells USING (id)
    JOIN model ON model.term = cells.term AND model.label = rest.label
    GROUP BY ALL
),
scores AS (
    SELECT id, label, own_label, alpha, ln(prior) + coalesce(evidence, 0) AS log_score
    FROM rest LEFT JOIN evidence USING (id, label, alpha)
), {_PREDICTIONS_CTE}"""


def _margins_cte(table: str, id_column: str) -> str:
    """Build the CTE that sums each text's term weights."""
    return f"""
margins AS (
    SELECT id, any_value(label) AS label, coalesce(sum(weight) FILTER (isfinite(weight)), 0) AS z
    FROM (SELECT {id_column} AS id, label, unnest(list_append({_TOKENS}, NULL)) AS term
          FROM {table})
    LEFT JOIN model_weights USING (term) GROUP BY id
)"""


MESSAGE_TOKENS = (
    f"SELECT message_id, {_TOKENS} AS tokens, len(tokens) AS n_tokens FROM messages"
)

MESSAGE_VOCABULARY = f"""WITH {_SPAM_MODEL_CTE}
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index,
       sum(n)::BIGINT AS n_occurrences, count(*) AS n_messages
FROM cells WHERE label IS NOT NULL GROUP BY term"""

MESSAGE_TERM_COUNTS = f"""WITH {_SPAM_MODEL_CTE}
SELECT id AS message_id, term, n AS n_occurrences FROM cells SEMI JOIN vocabulary USING (term)"""

SPAM_MODEL_FIT = f"WITH {_SPAM_MODEL_CTE} SELECT * FROM model"

SPAM_DETECTION = f"""WITH {_NEW_MESSAGES_CTE}
SELECT id AS message_id, label AS prediction, probability,
       round_even(probability * 100, 0) / 100 AS confidence
FROM verdicts"""

SPAM_CLASS_PROBABILITIES = f"""WITH {_NEW_MESSAGES_CTE}
SELECT id AS message_id, label, log_score, if(probability < 1e-300, 0, probability) AS probability
FROM posteriors"""

SPAM_TELLING_TERMS = f"""WITH {_SPAM_MODEL_CTE}, sides AS (
    SELECT label, term, n_occurrences AS n_inside,
           (sum(n_occurrences) OVER (PARTITION BY term) - n_occurrences)::BIGINT AS n_outside
    FROM model
)
SELECT label,
       row_number() OVER (
           PARTITION BY label ORDER BY (n_inside + 1) / (n_outside + 1) DESC, term
       )::INT AS term_rank,
       term, n_inside, n_outside,
       ln((n_inside + 1) / (n_tokens + v))
           - ln((n_outside + 1) / ((SELECT sum(n) FROM counts) - n_tokens + v)) AS log_ratio
FROM sides JOIN classes USING (label) QUALIFY term_rank <= 50"""

SPAM_SMOOTHING_SEARCH = f"""WITH {_SPAM_MODEL_CTE}, {_leave_one_out_cte("0.01, 0.1, 0.5, 1, 2")}
SELECT alpha, count(*) FILTER (label = own_label) AS n_correct, n_correct / count(*) AS accuracy,
       row_number() OVER (ORDER BY n_correct DESC, alpha DESC) = 1 AS is_best
FROM verdicts WHERE own_label IS NOT NULL GROUP BY alpha"""

SPAM_THRESHOLD_CURVE = f"""WITH {_SPAM_MODEL_CTE}, {_leave_one_out_cte("1")}, flagged AS (
    SELECT own_label,
           unnest([pct FOR pct IN range(5, 100, 5) IF probability >= pct / 100 - 1e-9]) AS pct
    FROM posteriors WHERE label = 'Spam' AND own_label IS NOT NULL
)
SELECT pct::INT AS threshold_pct, count(own_label) AS n_flagged,
       count(*) FILTER (own_label = 'Spam') AS n_caught,
       n_caught / greatest(n_flagged, 1) AS precision_score,
       n_caught / (SELECT greatest(count(*), 1) FROM texts WHERE label = 'Spam') AS recall_score
FROM range(5, 100, 5) AS cuts(pct) LEFT JOIN flagged USING (pct) GROUP BY pct"""

MULTICLASS_TEXT_CLASSIFIER = f"""WITH {_model("documents", "doc_id", "lang")}, {_leave_one_out_cte("1")}
SELECT id AS doc_id, texts.label AS lang, verdicts.label AS predicted
FROM texts LEFT JOIN verdicts USING (id)"""

PRETRAINED_LABELLING = f"""WITH {_margins_cte("messages", "message_id")}
SELECT id AS message_id, if(z > 0, 'POSITIVE', 'NEGATIVE') AS model_label,
       1 / (1 + exp(-abs(z))) AS score, if(z > 0, 'Spam', 'Not Spam') AS prediction,
       printf('%.2f', score)::DOUBLE AS confidence
FROM margins"""

SPAM_MODEL_AGREEMENT = f"""WITH {_NEW_MESSAGES_CTE}, {_margins_cte("messages", "message_id")}
SELECT verdicts.label AS trained_prediction, if(z > 0, 'Spam', 'Not Spam') AS pretrained_prediction,
       count(*) AS n_messages, count(*) / (SELECT count(*) FROM verdicts) AS message_share
FROM verdicts JOIN margins USING (id) GROUP BY 1, 2"""

CLASSIFICATION_REPORT = f"""WITH {_margins_cte("reviews", "review_id")},
judged AS (
    SELECT (label = 'Positive')::INT AS actual, (z > 0)::INT AS predicted
    FROM margins WHERE label IS NOT NULL
),
tallies AS (
    SELECT class, count(*) FILTER (actual = class) AS support,
           count(*) FILTER (predicted = class) AS flagged,
           count(*) FILTER (actual = predicted) AS hits
    FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS class FROM judged) GROUP BY class
),
per_class AS (
    SELECT *, hits / greatest(flagged, 1) AS p, hits / greatest(support, 1) AS r,
           if(hits = 0, 0, 2 * p * r / (p + r)) AS f, (sum(support) OVER ())::BIGINT AS total
    FROM tallies
)
SELECT class::VARCHAR AS row_name, p AS precision_score, r AS recall_score, f AS f1_score, support
FROM per_class
UNION ALL SELECT 'accuracy', NULL, NULL, sum(hits) / total, total FROM per_class GROUP BY total
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), total FROM per_class GROUP BY total
UNION ALL
SELECT 'weighted avg', sum(p * support) / total, sum(r * support) / total, sum(f * support) / total,
       total
FROM per_class GROUP BY total"""
