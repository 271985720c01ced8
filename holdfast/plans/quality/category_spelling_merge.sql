WITH texts (column_name, spelling, user_id) AS (
    SELECT 'gender', gender, user_id FROM users
    UNION ALL SELECT 'country', country, user_id FROM users
    UNION ALL SELECT 'device_type', device_type, user_id FROM users
    UNION ALL SELECT 'referral_source', referral_source, user_id FROM users
    UNION ALL SELECT 'learning_motivation', learning_motivation, user_id FROM users
    UNION ALL SELECT 'notification_type', notification_type, user_id FROM notifications
    UNION ALL SELECT 'channel', channel, user_id FROM notifications
    UNION ALL SELECT 'skill_practiced', skill_practiced, user_id FROM sessions
    UNION ALL SELECT 'churn_reason_category', churn_reason_category, user_id FROM churn_labels
), keyed AS (
    -- DuckDB lower-cases letter by letter, so the dotted capital I is first taken apart.
    SELECT *, replace(lower(replace(rtrim(spelling, ' '), chr(304), 'I' || chr(775))), 'ς', 'σ')
              AS category
    FROM texts WHERE spelling IS NOT NULL
), spellings AS (
    SELECT column_name, category, spelling, count(*) AS spelling_rows FROM keyed GROUP BY ALL
), churn AS (
    SELECT column_name, category, count(user_id) AS category_users, avg(churn_flag::INT) AS churn_rate
    FROM (SELECT DISTINCT column_name, category, user_id FROM keyed)
    LEFT JOIN churn_labels USING (user_id)
    GROUP BY ALL
)
SELECT column_name, spelling, spelling_rows,
       first_value(spelling) OVER (alike ORDER BY spelling_rows DESC, spelling) AS representative,
       (sum(spelling_rows) OVER alike)::BIGINT AS category_rows, category_users, churn_rate
FROM spellings JOIN churn USING (column_name, category)
WINDOW alike AS (PARTITION BY column_name, category)
