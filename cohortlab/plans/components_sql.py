"""Mean centering and covariance in DuckDB SQL; eigenvectors are tested against NumPy instead."""

_VALID_SHEETS_CTE = """
usable AS (
    SELECT * FROM exam_marks
    WHERE len(marks) = 12 AND len([mark FOR mark IN marks IF isfinite(mark)]) = 12
),
cells AS (
    SELECT sheet_id, generate_subscripts(marks, 1)::INT AS subject, unnest(marks) AS mark
    FROM usable
)"""

MARKS_SUBJECT_MEANS = f"""WITH {_VALID_SHEETS_CTE}
SELECT subject, count(*) AS n_sheets, avg(mark) AS subject_mean FROM cells GROUP BY subject"""

MARKS_CENTERED = f"""WITH {_VALID_SHEETS_CTE}
SELECT sheet_id, subject, avg(mark) OVER (PARTITION BY subject) AS subject_mean,
       if(abs(mark - subject_mean) <= 1e-9, 0, mark - subject_mean) AS centered
FROM cells"""

MARKS_COVARIANCE = f"""WITH {_VALID_SHEETS_CTE}
SELECT i.subject AS subject_i, j.subject AS subject_j,
       if(abs(covar_samp(i.mark, j.mark)) <= 1e-9, 0, covar_samp(i.mark, j.mark)) AS covariance
FROM cells i JOIN cells j USING (sheet_id) GROUP BY 1, 2 HAVING count(*) > 1"""
