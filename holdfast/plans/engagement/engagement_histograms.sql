WITH measured AS (
    SELECT * FROM (
        SELECT 'xp_gained' AS measure, xp_gained::DOUBLE AS v FROM daily_activity WHERE xp_gained > 0
        UNION ALL SELECT 'session_minutes', date_diff('microsecond', session_start, session_end) / 60000000 FROM sessions
        UNION ALL SELECT 'accuracy_percentage', accuracy_percentage FROM sessions
    ) WHERE isfinite(v)
), bounds AS (
    SELECT measure, if(min(v) = max(v), 0.5, 0) AS pad, min(v) - pad AS lo, max(v) + pad AS hi
    FROM measured GROUP BY measure
)
SELECT measure, i::INT AS bin_no, lo + i * (hi - lo) / 50 AS bin_start, lo + (i + 1) * (hi - lo) / 50 AS bin_end,
       count(*) FILTER (least(floor((v - lo) * 50 / (hi - lo)), 49) = i) AS value_count
FROM measured JOIN bounds USING (measure), range(50) bins (i) GROUP BY measure, i, lo, hi
