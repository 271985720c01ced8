WITH counts AS (
    SELECT count(*)::DOUBLE AS v FROM notifications WHERE user_id IS NOT NULL GROUP BY user_id
), bounds AS (
    SELECT if(min(v) = max(v), 0.5, 0) AS pad, min(v) - pad AS lo, max(v) + pad AS hi FROM counts
)
SELECT i::INT AS bin_no, lo + i * (hi - lo) / 100 AS bin_start, lo + (i + 1) * (hi - lo) / 100 AS bin_end,
       count(*) FILTER (least(floor((v - lo) * 100 / (hi - lo)), 99) = i) AS user_count
FROM counts, bounds, range(100) bins (i) GROUP BY i, lo, hi
