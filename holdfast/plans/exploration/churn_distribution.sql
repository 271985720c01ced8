SELECT churn_flag, count(*) AS user_count, count(*) / (SELECT count(churn_flag) FROM churn_labels) AS share
FROM churn_labels WHERE churn_flag IS NOT NULL GROUP BY churn_flag
