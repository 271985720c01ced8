WITH reports AS (
    SELECT churn_flag, lessons_completed AS v FROM daily_activity JOIN churn_labels USING (user_id)
    WHERE churn_flag IS NOT NULL AND lessons_completed IS NOT NULL
), boxes AS (
    SELECT churn_flag, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM reports GROUP BY churn_flag
)
SELECT churn_flag, n, q1, median, q3, min(v) FILTER (inside) AS whisker_low, max(v) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM (SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM reports JOIN boxes USING (churn_flag))
GROUP BY ALL
