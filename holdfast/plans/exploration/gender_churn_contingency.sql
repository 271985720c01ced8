WITH segments AS (
    SELECT 'gender' AS attribute, gender::VARCHAR AS segment, churn_flag
    FROM users JOIN churn_labels USING (user_id) WHERE churn_flag IS NOT NULL AND gender IS NOT NULL
), cells AS (
    SELECT attribute, segment, churn_flag, coalesce(observed, 0) AS observed, across * down / n AS expected
    FROM (SELECT attribute, count(*) AS n FROM segments GROUP BY ALL)
    JOIN (SELECT attribute, segment, count(*) AS across FROM segments GROUP BY ALL) USING (attribute)
    JOIN (SELECT attribute, churn_flag, count(*) AS down FROM segments GROUP BY ALL) USING (attribute)
    LEFT JOIN (SELECT *, count(*) AS observed FROM segments GROUP BY ALL) USING (attribute, segment, churn_flag)
)
SELECT segment AS gender, churn_flag, observed, expected FROM cells
