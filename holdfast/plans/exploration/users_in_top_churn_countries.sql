WITH labelled AS (
    SELECT user_id, gender, country, learning_motivation, churn_flag FROM users JOIN churn_labels USING (user_id)
)
SELECT * FROM labelled WHERE country IN (
    SELECT country FROM labelled WHERE churn_flag IS NOT NULL AND country IS NOT NULL
    GROUP BY country ORDER BY count(*) FILTER (churn_flag) / count(*) DESC, country LIMIT 15
)
