WITH seen AS (
    SELECT u.user_id, u.signup_date, u.plus_subscribed, max(a.activity_date) AS last_active_date,
           coalesce(max(a.activity_date), u.signup_date) AS last_seen
    FROM users u
    LEFT JOIN daily_activity a ON a.user_id = u.user_id AND a.lessons_completed > 0
         AND a.activity_date BETWEEN u.signup_date AND DATE '2025-08-31'
    GROUP BY u.user_id, u.signup_date, u.plus_subscribed
), endings AS (
    SELECT if(plus_subscribed, 'plus', 'free') AS plan,
           (least(last_seen + 31, DATE '2025-08-31') - signup_date)::INT AS tenure_days,
           sum(count(*)) OVER (PARTITION BY plan ORDER BY tenure_days DESC)::BIGINT AS at_risk,
           count(*) FILTER (last_seen + 31 <= DATE '2025-08-31') AS churned, count(*) - churned AS censored
    FROM seen WHERE signup_date <= DATE '2025-08-31' GROUP BY plan, tenure_days
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY plan ORDER BY tenure_days) AS survival FROM endings
