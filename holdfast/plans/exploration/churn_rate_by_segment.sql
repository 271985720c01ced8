SELECT attribute, segment, count(*) AS user_count, count(*) FILTER (churn_flag) AS churned_count,
       churned_count / user_count AS churn_rate,
       greatest(churn_rate - 1.959964 * sqrt(churn_rate * (1 - churn_rate) / user_count), 0) AS ci_low,
       least(churn_rate + 1.959964 * sqrt(churn_rate * (1 - churn_rate) / user_count), 1) AS ci_high
FROM (FROM users JOIN churn_labels USING (user_id) WHERE churn_flag IS NOT NULL)
UNPIVOT (segment FOR attribute IN (gender, learning_motivation, country))
GROUP BY attribute, segment
