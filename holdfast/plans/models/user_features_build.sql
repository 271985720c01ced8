WITH active AS (
    SELECT DISTINCT user_id, activity_date FROM daily_activity
    WHERE lessons_completed > 0 AND user_id IS NOT NULL
), runs AS (
    SELECT user_id, count(*) AS days, max(activity_date) AS last_day
    FROM (SELECT *, activity_date - row_number() OVER (PARTITION BY user_id ORDER BY activity_date)::INT AS run
          FROM active WHERE activity_date <= DATE '2025-08-31')
    GROUP BY user_id, run
), streaks AS (
    SELECT user_id, max(last_day) AS last_day, sum(days) AS days, max(days) AS longest FROM runs GROUP BY user_id
), reported AS (
    SELECT user_id, sum(lessons_completed) AS lessons, sum(xp_gained) AS xp, avg(daily_goal_met::INT) AS goal_rate,
           sum(time_spent_minutes) FILTER (isfinite(time_spent_minutes)) AS minutes
    FROM daily_activity WHERE activity_date <= DATE '2025-08-31' GROUP BY user_id
), studied AS (
    SELECT user_id, count(*) AS starts,
           avg(date_diff('microsecond', session_start, session_end) / 60000000) AS mean_session_minutes,
           avg(accuracy_percentage) FILTER (isfinite(accuracy_percentage)) AS mean_accuracy
    FROM sessions WHERE session_start < DATE '2025-09-01' GROUP BY user_id
), notified AS (
    SELECT user_id, count(*) AS sent, avg(opened::INT) AS open_rate, avg(clicked::INT) AS click_rate,
           avg(response_time_seconds) AS mean_response_seconds
    FROM notifications WHERE sent_date < DATE '2025-09-01' GROUP BY user_id
), enrolled AS (
    SELECT user_id, count(DISTINCT course_id) AS taken FROM user_courses
    WHERE start_date <= DATE '2025-08-31' GROUP BY user_id
)
SELECT user_id, (DATE '2025-08-31' - signup_date)::INT AS tenure_days, (DATE '2025-08-31' - last_day)::INT AS recency_days,
       coalesce(days, 0)::BIGINT AS active_days, coalesce(longest, 0)::INT AS longest_streak,
       coalesce(lessons, 0)::BIGINT AS total_lessons, coalesce(xp, 0)::BIGINT AS total_xp,
       coalesce(minutes, 0) AS total_minutes, goal_rate, coalesce(starts, 0) AS session_count, mean_session_minutes,
       mean_accuracy, coalesce(sent, 0) AS notification_count, open_rate, click_rate, mean_response_seconds,
       coalesce(taken, 0) AS course_count
FROM users LEFT JOIN streaks USING (user_id) LEFT JOIN reported USING (user_id) LEFT JOIN studied USING (user_id)
LEFT JOIN notified USING (user_id) LEFT JOIN enrolled USING (user_id)
