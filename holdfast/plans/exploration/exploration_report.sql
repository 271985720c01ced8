WITH sent AS (
    SELECT user_id, gender, country, learning_motivation, churn_flag, retention_days,
           (SELECT count(channel) FROM notifications n WHERE n.user_id = users.user_id) AS notifications_sent
    FROM users JOIN churn_labels USING (user_id)
), exposed AS (
    SELECT *, notifications_sent > (SELECT quantile_cont(notifications_sent, 0.5) FROM sent) AS high FROM sent
), segments AS (
    SELECT 'gender' AS attribute, gender::VARCHAR AS segment, churn_flag
    FROM users JOIN churn_labels USING (user_id) WHERE churn_flag IS NOT NULL AND gender IS NOT NULL
), cells AS (
    SELECT attribute, segment, churn_flag, coalesce(observed, 0) AS observed, across * down / n AS expected
    FROM (SELECT attribute, count(*) AS n FROM segments GROUP BY ALL)
    JOIN (SELECT attribute, segment, count(*) AS across FROM segments GROUP BY ALL) USING (attribute)
    JOIN (SELECT attribute, churn_flag, count(*) AS down FROM segments GROUP BY ALL) USING (attribute)
    LEFT JOIN (SELECT *, count(*) AS observed FROM segments GROUP BY ALL) USING (attribute, segment, churn_flag)
), shapes AS (
    SELECT attribute, (count(DISTINCT segment) - 1) * (count(DISTINCT churn_flag) - 1) AS dof
    FROM cells GROUP BY attribute
), flags AS (
    SELECT learning_motivation, churn_flag::INT AS y, avg(y) OVER () AS grand,
           avg(y) OVER (PARTITION BY learning_motivation) AS own
    FROM sent WHERE churn_flag IS NOT NULL AND learning_motivation IS NOT NULL
)
SELECT 'users_rows' AS metric, count(*)::DOUBLE AS metric_value FROM users
UNION ALL SELECT 'daily_activity_rows', count(*) FROM daily_activity
UNION ALL SELECT 'churn_labels_rows', count(*) FROM churn_labels
UNION ALL SELECT 'churn_rate', avg(churn_flag::INT) FROM churn_labels
UNION ALL SELECT 'open_rate', avg(opened::INT) FROM notifications
UNION ALL SELECT 'mean_positive_xp', avg(xp_gained) FROM daily_activity WHERE xp_gained > 0
UNION ALL SELECT 'mean_session_minutes', avg(date_diff('microsecond', session_start, session_end) / 60000000) FROM sessions
UNION ALL
SELECT 'anova_f', sum((own - grand) ** 2) / nullif(count(DISTINCT learning_motivation) - 1, 0)
                  / nullif(sum((y - own) ** 2), 0) * (count(*) - count(DISTINCT learning_motivation))
FROM flags
UNION ALL
SELECT 'chi_square', sum(greatest(abs(observed - expected) - if(dof = 1, 0.5, 0), 0) ** 2 / expected) FILTER (dof > 0)
FROM cells JOIN shapes USING (attribute)
UNION ALL
SELECT 'welch_t', (avg(retention_days) FILTER (high) - avg(retention_days) FILTER (NOT high))
                  / nullif(sqrt(var_samp(retention_days) FILTER (high) / count(retention_days) FILTER (high)
                      + var_samp(retention_days) FILTER (NOT high) / count(retention_days) FILTER (NOT high)), 0)
FROM exposed
UNION ALL
SELECT 'mann_whitney_u', coalesce(sum(sign(a.retention_days::BIGINT - b.retention_days) + 1), 0) / 2
FROM exposed a, exposed b WHERE a.high AND NOT b.high
