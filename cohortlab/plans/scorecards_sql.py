"""The scorecard queries in DuckDB SQL, written for clarity rather than for scale."""

GRADED_RECORDS_CTE = """
graded AS (
    SELECT *,
           if(attendance IS NULL OR study_hours IS NULL, NULL, (assignment_mark + test_mark) / 2)
               AS average,
           CASE WHEN average >= 85 THEN 'A' WHEN average >= 70 THEN 'B'
                WHEN average >= 60 THEN 'C' WHEN average < 60 THEN 'D' END AS grade,
           CASE WHEN average IS NULL THEN NULL
                WHEN average < 60 OR attendance < 80 OR study_hours < 5 THEN 'High Risk'
                WHEN average < 70 THEN 'Moderate Risk' ELSE 'Low Risk' END AS risk
    FROM score_records
)"""

_SCORE_CARDS_CTE = f"""{GRADED_RECORDS_CTE},
cards AS (SELECT * FROM roster LEFT JOIN graded USING (student_id)),
scored AS (SELECT * FROM cards WHERE average IS NOT NULL)"""

STUDENT_SCORE_CARDS = f"""WITH {_SCORE_CARDS_CTE}
SELECT seq, class_id, student_id, student_name, average, grade, attendance, study_hours, risk
FROM cards"""

PERFORMANCE_REPORT = f"""WITH {_SCORE_CARDS_CTE}, blocks AS (
    SELECT 1 AS section, 0 AS seq, ['', 'STUDENT PERFORMANCE REPORT', repeat('=', 45)] AS lines
    UNION ALL
    SELECT 2, seq, ['',
        'Student ID      : ' || student_id,
        'Name            : ' || coalesce(student_name, ''),
        'Average Score   : ' || printf('%.2f', average),
        'Grade           : ' || grade,
        'Attendance      : ' || attendance || '%',
        'Study Hours     : ' || study_hours || ' hrs/week',
        'Risk Level      : ' || risk,
        repeat('-', 45)]
    FROM scored
    UNION ALL
    SELECT 3, 0, ['', 'CLASS SUMMARY', repeat('=', 45),
        concat('Class Average Score   : ', printf('%.2f', sum(average) / count(*))),
        concat('Top Performing Student: ',
               first(student_name ORDER BY average DESC, seq) FILTER (average > 0)),
        if(count(*) FILTER (risk = 'High Risk') > 0, 'Students Needing Immediate Support:',
           'No students require immediate support.')]
    FROM scored
    UNION ALL
    SELECT 4, seq, [concat('- ', student_name)] FROM scored WHERE risk = 'High Risk'
)
SELECT row_number() OVER (ORDER BY section, seq, place) AS line_no, line
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM blocks)"""

ROSTER_AUDIT = f"""WITH {GRADED_RECORDS_CTE},
listed AS (SELECT student_id, count(*) AS n_entries FROM roster GROUP BY ALL)
SELECT 'missing_id' AS problem, '' AS student_id, n_entries FROM listed WHERE student_id IS NULL
UNION ALL
SELECT 'unknown', * FROM listed ANTI JOIN graded USING (student_id) WHERE student_id IS NOT NULL
UNION ALL
SELECT 'incomplete', listed.* FROM listed JOIN graded USING (student_id) WHERE average IS NULL
UNION ALL
SELECT 'repeated', * FROM listed WHERE student_id IN (
    SELECT student_id FROM roster GROUP BY student_id, class_id HAVING count(*) > 1)
UNION ALL
SELECT 'unlisted', student_id, 0 FROM graded ANTI JOIN listed USING (student_id)"""

CLASS_SUMMARY = f"""WITH {_SCORE_CARDS_CTE}, sizes AS (
    SELECT class_id, count(*) AS n_entries, count(average) AS n_scored,
           count(*) FILTER (risk = 'High Risk') AS n_high_risk, avg(average) AS class_average
    FROM cards GROUP BY class_id
), tops AS (
    SELECT * FROM scored WHERE average > 0
    QUALIFY row_number() OVER (PARTITION BY class_id ORDER BY average DESC, seq) = 1
)
SELECT sizes.*, student_id AS top_student_id,
       if(student_id IS NULL, '', student_name) AS top_student_name, average AS top_average
FROM sizes LEFT JOIN tops USING (class_id)"""

ROSTER_SUMMARY = f"""WITH {_SCORE_CARDS_CTE},
top AS (SELECT * FROM scored WHERE average > 0 ORDER BY average DESC, seq LIMIT 1)
SELECT count(*) AS n_entries, count(average) AS n_scored,
       count(*) FILTER (risk = 'High Risk') AS n_high_risk, avg(average) AS class_average,
       (SELECT student_id FROM top) AS top_student_id,
       if(EXISTS (FROM top), (SELECT student_name FROM top), '') AS top_student_name,
       (SELECT average FROM top) AS top_average
FROM cards"""

SUPPORT_LIST = f"""WITH {_SCORE_CARDS_CTE}
SELECT seq, row_number() OVER (ORDER BY seq) AS list_no, class_id, student_id, student_name,
       average < 60 AS low_average, attendance < 80 AS low_attendance, study_hours < 5 AS low_hours
FROM scored WHERE risk = 'High Risk'"""

GRADE_RISK_DISTRIBUTION = f"""WITH {_SCORE_CARDS_CTE}
SELECT coalesce(scored.grade, 'ALL') AS grade, coalesce(scored.risk, 'ALL') AS risk,
       count(*) AS n_entries, count(DISTINCT student_id) AS n_students,
       avg(average) AS mean_average
FROM scored GROUP BY CUBE (scored.grade, scored.risk) HAVING count(*) > 0"""

SCORE_RECORDS_UPSERT = """WITH deciding AS (
    SELECT * FROM score_changes WHERE student_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT student_id, student_name, assignment_mark, test_mark, attendance, study_hours, change_id
FROM deciding WHERE withdrawn IS NOT TRUE
UNION ALL BY NAME
SELECT * FROM score_records ANTI JOIN deciding USING (student_id)"""

RISK_HISTORY = f"""WITH history AS (
    SELECT * FROM score_changes WHERE student_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL BY NAME
    SELECT * FROM score_records
), {GRADED_RECORDS_CTE.replace("score_records", "history")}, starts AS (
    SELECT student_id, changed_at,
           if(withdrawn, 'Withdrawn', coalesce(risk, 'Incomplete')) AS status
    FROM graded QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY student_id ORDER BY changed_at NULLS FIRST)
)
SELECT student_id, row_number() OVER in_order AS period_no, status, changed_at AS valid_from,
       lead(changed_at) OVER in_order AS valid_to
FROM starts WINDOW in_order AS (PARTITION BY student_id ORDER BY changed_at NULLS FIRST)"""
