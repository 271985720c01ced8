WITH trials AS (
    SELECT user_id, held_out, unnest(['all', if(plus_subscribed, 'plus', 'free')]) AS segment,
           EXISTS (FROM daily_activity a
                   WHERE a.user_id = t.user_id AND lessons_completed > 0
                     AND activity_date - trial_date BETWEEN 1 AND 3)::INT AS outcome
    FROM (SELECT DISTINCT * FROM notification_trials) t JOIN users USING (user_id)
    WHERE held_out IS NOT NULL AND trial_date <= DATE '2025-08-28'
), contributions AS (
    SELECT segment, user_id, if(held_out, -1, 1) * (outcome - avg(outcome) OVER arm) / count(*) OVER arm AS part
    FROM trials WINDOW arm AS (PARTITION BY segment, held_out)
), errors AS (
    SELECT segment, count(*) AS user_count, sqrt(sum(own * own)) AS spread
    FROM (SELECT segment, sum(part) AS own FROM contributions GROUP BY segment, user_id) GROUP BY segment
)
SELECT segment, user_count,
       count(*) FILTER (NOT held_out) AS sent_trials, count(*) FILTER (held_out) AS held_trials,
       avg(outcome) FILTER (NOT held_out) AS sent_rate, avg(outcome) FILTER (held_out) AS held_rate,
       sent_rate - held_rate AS effect, effect / nullif(held_rate, 0) AS lift,
       CASE WHEN user_count > 1 AND effect IS NOT NULL THEN spread END AS std_error
FROM trials JOIN errors USING (segment) GROUP BY segment, user_count, spread
