WITH lines AS (
    SELECT DISTINCT line_id, user_id,
           CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS document
    FROM landing_rows WHERE target_table = 'daily_activity'
), fields AS (
    SELECT line_id, user_id, field, type,
           coalesce(json_extract(document, '$.' || field), fallback::JSON) AS v,
           json_type(v) AS kind, v ->> '$' AS text,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(text AS DOUBLE) END AS number,
           try_cast(trunc(number) AS INT) AS whole
    FROM lines, (VALUES
        ('activity_date', 'date', 'null'), ('lessons_completed', 'int', '0'), ('xp_gained', 'int', '0'),
        ('time_spent_minutes', 'double', '0'), ('streak_days', 'int', '0'), ('daily_goal_met', 'flag', 'false'),
        ('leaderboard_rank', 'int', 'null'), ('plus_active', 'flag', 'false')
    ) rules (field, type, fallback)
)
SELECT line_id, user_id,
       max(try_cast(text AS DATE)) FILTER (field = 'activity_date') AS activity_date,
       max(whole) FILTER (field = 'lessons_completed') AS lessons_completed,
       max(whole) FILTER (field = 'xp_gained') AS xp_gained,
       max(number) FILTER (field = 'time_spent_minutes') AS time_spent_minutes,
       max(whole) FILTER (field = 'streak_days') AS streak_days,
       max(text = 'true') FILTER (field = 'daily_goal_met') AS daily_goal_met,
       max(whole) FILTER (field = 'leaderboard_rank') AS leaderboard_rank,
       max(text = 'true') FILTER (field = 'plus_active') AS plus_active
FROM fields GROUP BY line_id, user_id
HAVING bool_and(CASE
    WHEN type = 'date' THEN strftime(try_cast(text AS DATE), '%Y-%m-%d') = text
    WHEN kind = 'NULL' THEN true
    WHEN type = 'int' THEN whole IS NOT NULL
    WHEN type = 'double' THEN isfinite(number)
    ELSE kind = 'BOOLEAN'
END IS TRUE)
