WITH reported AS (
    SELECT user_id, activity_date AS study_date, count(*) AS reports, bool_or(lessons_completed > 0) IS TRUE AS active
    FROM daily_activity WHERE user_id IS NOT NULL GROUP BY 1, 2
), logged AS (
    SELECT user_id, session_start::DATE AS study_date, count(*) AS starts
    FROM sessions WHERE user_id IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, study_date,
       CASE WHEN starts IS NULL THEN 'no_sessions' WHEN reports IS NULL THEN 'no_report' ELSE 'no_lessons' END AS finding,
       coalesce(reports, 0) AS activity_rows, coalesce(starts, 0) AS session_rows
FROM reported FULL JOIN logged USING (user_id, study_date)
WHERE (active IS TRUE) <> (starts IS NOT NULL)
