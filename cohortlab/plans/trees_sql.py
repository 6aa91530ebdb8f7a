"""The buyer queries in DuckDB SQL, written for clarity rather than for scale."""

_ENCODED_BUYERS_CTE = """
training AS (SELECT * FROM buyers WHERE COLUMNS(*) IS NOT NULL),
codes AS (
    SELECT column_name, category,
           (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
           count(*) AS n_rows
    FROM (UNPIVOT training ON COLUMNS(* EXCLUDE buyer_id) INTO NAME column_name VALUE category)
    GROUP BY column_name, category
),
coded AS (
    SELECT buyer_id, buys_computer AS label,
           (SELECT code FROM codes WHERE column_name = 'age' AND category = age) AS age_code,
           (SELECT code FROM codes WHERE column_name = 'student' AND category = student)
               AS student_code,
           (SELECT code FROM codes WHERE column_name = 'credit_rating' AND category = credit_rating)
               AS credit_rating_code,
           (SELECT code FROM codes WHERE column_name = 'income' AND category = income)
               AS income_code,
           (SELECT code FROM codes WHERE column_name = 'buys_computer' AND category = buys_computer)
               AS target_code,
           buyer_id IN (SELECT buyer_id FROM training) AS is_training
    FROM buyers
),
at_0 AS MATERIALIZED (
    SELECT buyer_id, label, is_training, '' AS path,
           [age_code, student_code, credit_rating_code, income_code] AS x
    FROM coded WHERE list_count(x) = 4
)"""

_FEATURE_NAME = "['age', 'student', 'credit_rating', 'income'][place]"


def _tree_level_cte(depth: int) -> str:
    """Build CTEs that split the nodes at ``depth``. Paths encode the L/R branches from the root."""
    return f"""
cuts_{depth} AS (
    SELECT path, place, code,
           (code + lead(code) OVER (PARTITION BY path, place ORDER BY code)) / 2 AS threshold
    FROM (SELECT DISTINCT path, generate_subscripts(x, 1) AS place, unnest(x) AS code
          FROM at_{depth} WHERE is_training)
    QUALIFY threshold IS NOT NULL
),
gains_{depth} AS (
    SELECT path, place, code, threshold, entropy(label) AS impurity,
           count(*) FILTER (x[place] <= code) AS n_left, count(*) - n_left AS n_right,
           impurity - (n_left * entropy(label) FILTER (x[place] <= code)
                       + n_right * entropy(label) FILTER (x[place] > code)) / count(*) AS gain
    FROM cuts_{depth} JOIN at_{depth} USING (path) WHERE is_training
    GROUP BY path, place, code, threshold
),
splits_{depth} AS MATERIALIZED (
    SELECT path, place, threshold
    FROM (FROM gains_{depth} WHERE impurity > 0
          QUALIFY gain >= max(gain) OVER (PARTITION BY path) - 1e-12)
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY place, threshold) = 1
),
at_{depth + 1} AS MATERIALIZED (
    SELECT buyer_id, label, is_training, path || if(x[place] <= threshold, 'L', 'R') AS path, x
    FROM at_{depth} JOIN splits_{depth} USING (path)
)"""


_TREE_CTE = f"""{_ENCODED_BUYERS_CTE}, {_tree_level_cte(0)}, {_tree_level_cte(1)}, {_tree_level_cte(2)},
visits AS (FROM at_0 UNION ALL FROM at_1 UNION ALL FROM at_2 UNION ALL FROM at_3),
splits AS (FROM splits_0 UNION ALL FROM splits_1 UNION ALL FROM splits_2),
nodes AS (
    SELECT path, (row_number() OVER (ORDER BY path) - 1)::INT AS node_id,
           entropy(label) AS entropy, count(*) AS n_rows, count(*) FILTER (label = 'Yes') AS n_yes,
           first(label ORDER BY votes DESC, label) AS node_class
    FROM (SELECT *, count(*) OVER (PARTITION BY path, label) AS votes FROM visits WHERE is_training)
    GROUP BY path
),
leaves AS (
    SELECT buyer_id, node_class, n_yes / n_rows AS yes_share
    FROM (SELECT buyer_id, max(path) AS path FROM visits GROUP BY buyer_id) JOIN nodes USING (path)
)"""

BUYER_LABEL_CODES = f"WITH {_ENCODED_BUYERS_CTE} SELECT * FROM codes"

BUYER_FEATURE_TABLE = f"WITH {_ENCODED_BUYERS_CTE} SELECT * EXCLUDE label FROM coded"

BUYER_SPLIT_GAINS = f"""WITH {_ENCODED_BUYERS_CTE}, {_tree_level_cte(0)}
SELECT {_FEATURE_NAME} AS feature, code AS left_code, n_left, n_right,
       if(gain < 1e-9, 0, gain) AS gain
FROM gains_0"""

PURCHASE_TREE_NODES = f"""WITH {_TREE_CTE}
SELECT node.node_id, parent.node_id AS parent_id, length(node.path)::INT AS depth,
       {_FEATURE_NAME} AS feature, threshold, node.entropy, node.n_rows, node.n_yes, node.node_class
FROM nodes node LEFT JOIN splits USING (path)
LEFT JOIN nodes parent ON node.path <> '' AND parent.path = left(node.path, -1)"""

PURCHASE_PREDICTIONS = f"""WITH {_TREE_CTE}
SELECT buyer_id,
       CASE WHEN node_class = 'Yes' THEN 'YES' WHEN node_class <> 'Yes' THEN 'NO' END AS prediction
FROM buyers LEFT JOIN leaves USING (buyer_id) WHERE buys_computer IS NULL"""

PURCHASE_TREE_SCORING = f"""WITH {_TREE_CTE}
SELECT buyer_id, node_class AS predicted, yes_share FROM buyers LEFT JOIN leaves USING (buyer_id)"""
