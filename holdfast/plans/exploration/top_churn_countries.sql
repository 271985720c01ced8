SELECT country, row_number() OVER (ORDER BY count(*) FILTER (churn_flag) / count(*) DESC, country)::INT
       AS country_rank,
       count(*) AS user_count, count(*) FILTER (churn_flag) AS churned_count, churned_count / user_count AS churn_rate
FROM users JOIN churn_labels USING (user_id)
WHERE churn_flag IS NOT NULL AND country IS NOT NULL
GROUP BY country QUALIFY country_rank <= 15
