"""The concept queries in DuckDB SQL, using exhaustive search over each concept's possible rules."""


def _covers_sql(rule_col: str, values_col: str) -> str:
    return (
        "("
        + " AND ".join(
            f"{rule_col}[{i}] IN ('?', {values_col}[{i}])" for i in range(1, 9)
        )
        + ")"
    )


_RUNNING_SPECIFIC_BOUNDARY = ", ".join(
    f"if(count(DISTINCT attrs[{i}]) FILTER (positive) OVER so_far > 1, '?',"
    f" coalesce(min(attrs[{i}]) FILTER (positive) OVER so_far, 'Φ'))"
    for i in range(1, 9)
)

_HYPOTHESES_CTE = """
guesses AS (SELECT * FROM hypotheses WHERE len(attrs) = 8 AND list_count(attrs) = 8)"""

_EXAMPLES_CTE = f"""
usable AS (
    SELECT seq, concept_id, attrs, label = 'Yes' AS positive FROM concept_examples
    WHERE len(attrs) = 8 AND list_count(attrs) = 8 AND NOT list_has_any(attrs, ['?', 'Φ'])
),
steps AS (
    SELECT *, row_number() OVER so_far AS step,
           count(*) FILTER (positive) OVER so_far AS n_positives,
           [{_RUNNING_SPECIFIC_BOUNDARY}] AS specific
    FROM usable WHERE positive IS NOT NULL WINDOW so_far AS (PARTITION BY concept_id ORDER BY seq)
),
concepts AS (
    SELECT concept_id, arg_max(specific, seq) AS specific, max(n_positives) AS n_positives,
           arg_min(positive, seq) AS opens_positive, arg_min(attrs, seq) FILTER (positive) AS anchor
    FROM steps GROUP BY concept_id
)"""

# Enumerate the rules covering a concept's first positive, with the first example each misclassifies.
_RULES_CTE = f"""{_EXAMPLES_CTE},
rules AS (
    SELECT concept_id, kept,
           [if(kept & (1 << (i - 1)) > 0, anchor[i], '?') FOR i IN range(1, 9)] AS rule,
           kept & ~(SELECT coalesce(bit_or(1 << (attr_pos - 1)), 0) FROM attribute_domains
                    WHERE attr_pos BETWEEN 1 AND 8 AND anchor[attr_pos] = attr_value) AS undeclared
    FROM (SELECT *, unnest(range(256)) AS kept FROM concepts WHERE n_positives > 0)
),
failures AS (
    SELECT concept_id, kept, rule, undeclared,
           min(seq) FILTER ({_covers_sql("rule", "attrs")} <> positive) AS fails_at
    FROM rules JOIN steps USING (concept_id) GROUP BY ALL
),
widenings AS (
    SELECT narrow.concept_id, narrow.kept, dropped, wide.fails_at
    FROM (SELECT *, unnest([1 << i FOR i IN range(8) IF kept & (1 << i) > 0]) AS dropped
          FROM failures) narrow
    JOIN failures wide ON wide.concept_id = narrow.concept_id AND wide.kept = narrow.kept - dropped
),
lifetimes AS (
    SELECT concept_id, rule, max(widenings.fails_at) AS since, failures.fails_at AS until
    FROM failures LEFT JOIN widenings USING (concept_id, kept) WHERE undeclared = 0
    GROUP BY concept_id, rule, failures.fails_at HAVING count(widenings.fails_at) = count(dropped)
),
general AS (SELECT concept_id, rule FROM lifetimes WHERE until IS NULL)"""

SPECIFIC_BOUNDARY = f"""WITH {_EXAMPLES_CTE}
SELECT concept_id, array_to_string(specific, '|') AS hypothesis, n_positives FROM concepts"""

VERSION_SPACE_ANY_ORDER = f"""WITH {_RULES_CTE}
SELECT concept_id, 'S' AS boundary, array_to_string(specific, '|') AS hypothesis FROM concepts
UNION ALL
SELECT concept_id, 'G', array_to_string(rule, '|') FROM general JOIN concepts USING (concept_id)"""

CANDIDATE_ELIMINATION = f"{VERSION_SPACE_ANY_ORDER} WHERE opens_positive"

VERSION_SPACE_TRACE = f"""WITH {_RULES_CTE}
SELECT seq, 'S' AS boundary, array_to_string(specific, '|') AS hypothesis, concept_id, step
FROM steps
UNION ALL
SELECT seq, 'G', array_to_string(rule, '|'), concept_id, step
FROM steps JOIN lifetimes USING (concept_id) JOIN concepts USING (concept_id)
WHERE opens_positive AND coalesce(seq >= since, true) AND coalesce(seq < until, true)"""

VERSION_SPACE_CLASSIFY = f"""WITH {_RULES_CTE}
SELECT seq, concept_id,
       CASE WHEN count(rule) = 0 THEN 'No Model'
            WHEN bool_or({_covers_sql("specific", "attrs")}) THEN 'Yes'
            WHEN bool_or({_covers_sql("rule", "attrs")}) THEN 'Undecided' ELSE 'No' END AS verdict
FROM usable LEFT JOIN concepts USING (concept_id) LEFT JOIN general USING (concept_id)
WHERE positive IS NULL GROUP BY seq, concept_id"""

NEXT_EXAMPLES = f"""WITH {_RULES_CTE}
SELECT concept_id, seq, count(*) AS n_candidates,
       count(*) FILTER {_covers_sql("rule", "attrs")} AS n_covering
FROM usable JOIN failures USING (concept_id)
WHERE positive IS NULL AND fails_at IS NULL AND undeclared = 0
GROUP BY concept_id, seq HAVING n_covering BETWEEN 1 AND n_candidates - 1
QUALIFY 1 = row_number() OVER (
    PARTITION BY concept_id ORDER BY abs(n_covering - n_candidates / 2), seq)"""

CONCEPT_CONFLICTS = f"""WITH {_EXAMPLES_CTE}
SELECT seq, concept_id,
       (SELECT min(twin.seq) FROM usable twin
        WHERE twin.positive AND twin.concept_id = e.concept_id AND twin.attrs = e.attrs) AS twin_seq
FROM usable e JOIN concepts USING (concept_id)
WHERE NOT positive AND {_covers_sql("specific", "attrs")}"""

_COVERAGE_CTE = f"""{_HYPOTHESES_CTE},
coverage AS (
    SELECT hypothesis_id, concept_id, g.attrs,
           count(*) FILTER (positive AND {_covers_sql("g.attrs", "e.attrs")}) AS positives_covered,
           count(*) FILTER (positive) - positives_covered AS positives_missed,
           count(*) FILTER (NOT positive AND {_covers_sql("g.attrs", "e.attrs")}) AS negatives_covered
    FROM guesses g LEFT JOIN usable e USING (concept_id) GROUP BY hypothesis_id, concept_id, g.attrs
)"""

HYPOTHESIS_COVERAGE = f"""WITH {_EXAMPLES_CTE}, {_COVERAGE_CTE}
SELECT * EXCLUDE attrs, positives_missed = 0 AND negatives_covered = 0 AS is_consistent
FROM coverage"""

RETAIN_COVERING = f"""WITH {_EXAMPLES_CTE}, {_COVERAGE_CTE}
SELECT hypothesis_id, concept_id, array_to_string(attrs, '|') AS hypothesis
FROM coverage WHERE positives_missed = 0"""

SPECIALIZE_GENERAL = f"""WITH {_RULES_CTE}, {_COVERAGE_CTE}, refinements AS (
    SELECT hypothesis_id, concept_id, kept, rule, undeclared,
           list_sum([if(attrs[i] = rule[i], 0, 1 << (i - 1)) FOR i IN range(1, 9)])::INT AS added
    FROM coverage JOIN failures USING (concept_id)
    WHERE negatives_covered > 0 AND fails_at IS NULL AND {_covers_sql("attrs", "rule")}
)
SELECT hypothesis_id, array_to_string(attrs, '|') AS hypothesis, concept_id, 0 AS n_added
FROM coverage WHERE negatives_covered = 0
UNION ALL
SELECT hypothesis_id, array_to_string(rule, '|'), concept_id, bit_count(added)::INT
FROM refinements r WHERE undeclared & added = 0 AND NOT EXISTS (
    FROM widenings w WHERE w.concept_id = r.concept_id AND w.kept = r.kept
                       AND w.dropped & r.added > 0 AND w.fails_at IS NULL)"""

GENERALITY_PAIRS = f"""WITH {_HYPOTHESES_CTE}
SELECT g.hypothesis_id AS general_id, s.hypothesis_id AS specific_id, concept_id,
       g.attrs <> s.attrs AS is_strict
FROM guesses g JOIN guesses s USING (concept_id) WHERE {_covers_sql("g.attrs", "s.attrs")}"""

PRUNE_GENERAL = f"""WITH {_HYPOTHESES_CTE}
SELECT hypothesis_id, concept_id, array_to_string(attrs, '|') AS hypothesis FROM guesses
WHERE hypothesis_id NOT IN (SELECT specific_id FROM ({GENERALITY_PAIRS}) WHERE is_strict)"""
