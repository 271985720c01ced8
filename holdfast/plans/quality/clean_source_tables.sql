WITH bad_courses AS (
    SELECT course_id FROM courses
    WHERE (target_language_id IS NOT NULL AND target_language_id NOT IN (SELECT language_id FROM languages))
       OR (base_language_id IS NOT NULL AND base_language_id NOT IN (SELECT language_id FROM languages))
), enrolments AS (
    SELECT user_course_id,
           (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users))
               OR (course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses)) AS is_orphan,
           course_id IN (FROM bad_courses) AS lost_parent
    FROM user_courses
), judged (table_name, row_id, first_id, user_id, is_orphan, lost_parent) AS (
    SELECT 'courses', course_id, NULL::BIGINT, NULL::BIGINT, true, false FROM bad_courses
    UNION ALL SELECT 'user_courses', user_course_id, NULL, NULL, is_orphan, lost_parent FROM enrolments
    UNION ALL SELECT 'churn_labels', user_id, NULL, user_id, false, false FROM churn_labels
    UNION ALL SELECT 'daily_activity', activity_id,
           min(activity_id) OVER (PARTITION BY user_id, activity_date, lessons_completed, xp_gained,
               time_spent_minutes, streak_days, daily_goal_met, leaderboard_rank, plus_active),
           user_id, false, false
    FROM daily_activity
    UNION ALL SELECT 'sessions', session_id,
           min(session_id) OVER (PARTITION BY user_id, user_course_id, session_start, session_end,
               exercises_completed, accuracy_percentage, skill_practiced, hearts_lost, gems_earned),
           user_id,
           user_course_id IS NOT NULL AND user_course_id NOT IN (SELECT user_course_id FROM enrolments),
           user_course_id IN (SELECT user_course_id FROM enrolments WHERE is_orphan OR lost_parent)
    FROM sessions
    UNION ALL SELECT 'notifications', notification_id,
           min(notification_id) OVER (PARTITION BY user_id, sent_date, notification_type, opened,
               clicked, response_time_seconds, channel),
           user_id, false, false
    FROM notifications
)
SELECT table_name, row_id,
       CASE WHEN first_id < row_id THEN 'resent'
            WHEN is_orphan OR (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users))
            THEN 'orphan'
            WHEN lost_parent THEN 'parent_removed' END AS reason,
       CASE WHEN first_id < row_id THEN first_id END AS first_id
FROM judged
WHERE reason IS NOT NULL
