WITH rules (target_table, field, type, required, max_length) AS (VALUES
    ('users', 'signup_date', 'date', true, NULL),
    ('users', 'age', 'int', false, NULL),
    ('users', 'gender', 'text', false, 20),
    ('users', 'country', 'text', false, 50),
    ('users', 'device_type', 'text', false, 20),
    ('users', 'referral_source', 'text', false, 50),
    ('users', 'learning_motivation', 'text', false, 50),
    ('users', 'email_verified', 'flag', false, NULL),
    ('users', 'plus_subscribed', 'flag', false, NULL),
    ('daily_activity', 'activity_date', 'date', true, NULL),
    ('daily_activity', 'lessons_completed', 'int', false, NULL),
    ('daily_activity', 'xp_gained', 'int', false, NULL),
    ('daily_activity', 'time_spent_minutes', 'double', false, NULL),
    ('daily_activity', 'streak_days', 'int', false, NULL),
    ('daily_activity', 'daily_goal_met', 'flag', false, NULL),
    ('daily_activity', 'leaderboard_rank', 'int', false, NULL),
    ('daily_activity', 'plus_active', 'flag', false, NULL),
    ('sessions', 'user_course_id', 'bigint', false, NULL),
    ('sessions', 'session_start', 'time', true, NULL),
    ('sessions', 'session_end', 'time', false, NULL),
    ('sessions', 'exercises_completed', 'int', false, NULL),
    ('sessions', 'accuracy_percentage', 'double', false, NULL),
    ('sessions', 'skill_practiced', 'text', false, 50),
    ('sessions', 'hearts_lost', 'int', false, NULL),
    ('sessions', 'gems_earned', 'int', false, NULL),
    ('notifications', 'sent_date', 'time', true, NULL),
    ('notifications', 'notification_type', 'text', false, 50),
    ('notifications', 'opened', 'flag', false, NULL),
    ('notifications', 'clicked', 'flag', false, NULL),
    ('notifications', 'response_time_seconds', 'int', false, NULL),
    ('notifications', 'channel', 'text', false, 20)
), lines AS (
    SELECT DISTINCT line_id, user_id, target_table,
           CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS document
    FROM landing_rows
), fields AS (
    SELECT *, nullif(json_type(document, '$.' || field), 'NULL') AS kind,
           json_extract_string(document, '$.' || field) AS text,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(text AS DOUBLE) END AS number
    FROM lines JOIN rules USING (target_table)
), faults AS (
    SELECT line_id,
           bool_or(kind IS NOT NULL AND CASE type
               WHEN 'text' THEN kind = 'VARCHAR'
               WHEN 'flag' THEN kind = 'BOOLEAN'
               WHEN 'int' THEN try_cast(trunc(number) AS INT) IS NOT NULL
               WHEN 'bigint' THEN try_cast(trunc(number) AS BIGINT) IS NOT NULL
               WHEN 'double' THEN isfinite(number)
               WHEN 'date' THEN strftime(try_cast(text AS DATE), '%Y-%m-%d') = text
               WHEN 'time' THEN strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text
           END IS NOT TRUE) AS bad_type,
           bool_or(required AND kind IS NULL) AS missing,
           bool_or(length(text) > max_length) AS too_long,
           bool_or(field = 'age' AND trunc(number) NOT BETWEEN 18 AND 100) AS age_range
    FROM fields GROUP BY line_id
), judged AS (
    SELECT lines.*, CASE
               WHEN faults.line_id IS NULL THEN 'unknown_table'
               WHEN document IS NULL THEN 'malformed'
               WHEN bad_type THEN 'bad_type'
               WHEN missing OR target_table = 'users' AND user_id IS NULL THEN 'missing_required'
               WHEN too_long THEN 'too_long'
               WHEN age_range THEN 'age_range'
           END AS fault
    FROM lines LEFT JOIN faults ON faults.line_id = lines.line_id
)
SELECT line_id, target_table, CASE
           WHEN fault IS NOT NULL THEN fault
           WHEN target_table = 'users' AND (user_id IN (SELECT user_id FROM users)
                OR line_id > min(line_id) OVER (PARTITION BY target_table, user_id, fault)) THEN 'duplicate_key'
           ELSE 'loaded'
       END AS outcome
FROM judged
