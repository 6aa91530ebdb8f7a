"""The activity queries in DuckDB SQL, written for clarity rather than for scale."""

from cohortlab.plans.scorecards_sql import GRADED_RECORDS_CTE

_WHITESPACE_PATTERN = r"[\pZ\x09-\x0d\x1c-\x1f\x85]"

CHECKED_LINES_CTE = rf"""
split AS (
    SELECT seq, log_file, regexp_replace(line, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS stripped,
           [regexp_replace(part, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')
            FOR part IN string_split(line, '|')] AS f
    FROM activity_log
), checked AS (
    SELECT *, len(f) = 5
           AND regexp_full_match(f[1], 'S\p{{Nd}}+')
           AND regexp_full_match(f[2], '[\pL\pN_]+')
           AND f[3] IN ('LOGIN', 'LOGOUT', 'SUBMIT_ASSIGNMENT')
           AND regexp_full_match(f[4], '\p{{Nd}}{{4}}-\p{{Nd}}{{2}}-\p{{Nd}}{{2}}')
           AND regexp_full_match(f[5], '\p{{Nd}}{{2}}:\p{{Nd}}{{2}}') AS accepted
    FROM split
)"""

LOG_EVENTS_CTE = f"""{CHECKED_LINES_CTE}, log_events AS (
    SELECT seq, log_file, f[1] AS student_id, f[2] AS student_name, f[3] AS activity,
           f[4] AS log_date, f[5] AS log_time,
           CASE WHEN regexp_full_match(f[5], '([01][0-9]|2[0-3]):[0-5][0-9]') AND f[4] >= '0001'
                THEN try_cast(f[4] || ' ' || f[5] || ':00' AS TIMESTAMP) END AS moment
    FROM checked WHERE accepted
)"""

STUDENT_TOTALS_CTE = f"""{LOG_EVENTS_CTE}, totals AS (
    SELECT student_id, arg_min(student_name, seq) AS student_name,
           count(*) FILTER (activity = 'LOGIN') AS logins,
           count(*) FILTER (activity = 'LOGOUT') AS logouts,
           count(*) FILTER (activity = 'SUBMIT_ASSIGNMENT') AS submissions,
           min(seq) AS first_seq, max(seq) AS last_seq,
           min(seq) FILTER (activity <> 'SUBMIT_ASSIGNMENT') AS first_session_seq,
           count(DISTINCT student_name) AS n_names
    FROM log_events GROUP BY student_id
)"""

LOG_PARSE = f"WITH {LOG_EVENTS_CTE} SELECT * EXCLUDE (log_file, moment) FROM log_events"

LOG_REJECTS = f"""WITH {CHECKED_LINES_CTE}
SELECT seq, log_file, stripped AS line, 'Incorrect format: ' || stripped AS reason
FROM checked WHERE NOT accepted"""

LOG_FILE_QUALITY = f"""WITH {LOG_EVENTS_CTE}, copies AS (
    SELECT seq, moment, row_number() OVER (
        PARTITION BY student_id, student_name, activity, log_date, log_time ORDER BY seq) AS copy_no
    FROM log_events
)
SELECT log_file, count(*) AS n_lines, count(*) FILTER (accepted) AS n_events,
       count(*) FILTER (NOT accepted) AS n_rejects,
       count(*) FILTER (accepted AND moment IS NULL) AS n_impossible,
       count(*) FILTER (copy_no > 1) AS n_repeats
FROM checked LEFT JOIN copies USING (seq) GROUP BY log_file"""

STUDENT_DIRECTORY = f"""WITH {STUDENT_TOTALS_CTE}
SELECT student_id, student_name, first_seq, n_names FROM totals"""

ACTIVITY_HISTORY = f"""WITH {LOG_EVENTS_CTE}
SELECT student_id, row_number() OVER (PARTITION BY student_id ORDER BY seq) AS event_no,
       seq, activity, log_date, log_time
FROM log_events"""

ACTIVITY_SUMMARY = f"""WITH {STUDENT_TOTALS_CTE}
SELECT student_id, student_name, logins, submissions FROM totals"""

DAILY_ACTIVITY = f"""WITH {LOG_EVENTS_CTE}
SELECT log_date, activity, count(*) AS n_events, min(seq) AS first_seq
FROM log_events GROUP BY ALL"""

ABNORMAL_LOGINS = f"""WITH {STUDENT_TOTALS_CTE}
SELECT student_id, logins - logouts AS extra_logins, first_session_seq AS first_seq
FROM totals WHERE logins > logouts"""

LOGIN_SESSIONS = f"""WITH {LOG_EVENTS_CTE}, followed AS (
    SELECT *, lead(activity) OVER clock AS next_activity, lead(seq) OVER clock AS next_seq,
           lead(moment) OVER clock AS next_moment
    FROM log_events WHERE activity <> 'SUBMIT_ASSIGNMENT' AND moment IS NOT NULL
    WINDOW clock AS (PARTITION BY student_id ORDER BY moment, seq)
)
SELECT seq AS login_seq, student_id,
       CASE next_activity WHEN 'LOGOUT' THEN 'closed' WHEN 'LOGIN' THEN 'repeated'
            ELSE 'open' END AS outcome,
       if(next_activity = 'LOGOUT', next_seq, NULL) AS logout_seq,
       if(next_activity = 'LOGOUT', date_diff('minute', moment, next_moment), NULL)
           AS duration_minutes
FROM followed WHERE activity = 'LOGIN'"""

STUDENT_OVERVIEW = f"""WITH {STUDENT_TOTALS_CTE}, {GRADED_RECORDS_CTE}
SELECT coalesce(g.student_id, t.student_id) AS student_id,
       coalesce(g.student_name, t.student_name) AS student_name,
       g.student_id IS NOT NULL AS has_record, t.student_id IS NOT NULL AS has_events,
       average, risk, coalesce(logins, 0) AS logins, coalesce(submissions, 0) AS submissions,
       coalesce(logins - logouts, 0) AS login_balance
FROM graded g FULL JOIN totals t ON g.student_id = t.student_id"""

CLASS_DAILY_ACTIVITY = f"""WITH {LOG_EVENTS_CTE}
SELECT class_id, log_date, count(DISTINCT student_id) AS active_students,
       count(*) FILTER (activity = 'LOGIN') AS logins,
       count(*) FILTER (activity = 'LOGOUT') AS logouts,
       count(*) FILTER (activity = 'SUBMIT_ASSIGNMENT') AS submissions
FROM log_events JOIN (SELECT DISTINCT class_id, student_id FROM roster) USING (student_id)
GROUP BY ALL"""
