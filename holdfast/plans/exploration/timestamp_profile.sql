WITH profiled (table_name, column_name, times) AS (
    SELECT 'sessions', 'session_start', list(session_start) FROM sessions
    UNION ALL SELECT 'sessions', 'session_end', list(session_end) FROM sessions
    UNION ALL SELECT 'sessions', 'arrived_at', list(arrived_at) FROM sessions
    UNION ALL SELECT 'notifications', 'sent_date', list(sent_date) FROM notifications
    UNION ALL SELECT 'notifications', 'arrived_at', list(arrived_at) FROM notifications
    UNION ALL SELECT 'daily_activity', 'arrived_at', list(arrived_at) FROM daily_activity
), ordered AS (
    SELECT table_name, column_name, list_sort([epoch_us(t) FOR t IN times IF t IS NOT NULL]) AS micros,
           coalesce(list_count(times), 0) AS n
    FROM profiled
), cut AS (
    SELECT *, [make_timestamp(micros[p // 4 + 1] + (micros[(p + 3) // 4 + 1] - micros[p // 4 + 1]) * (p % 4) // 4)
               FOR p IN [0, n - 1, 2 * (n - 1), 3 * (n - 1), 4 * (n - 1)]] AS cuts
    FROM ordered
)
SELECT table_name, column_name, n,
       make_timestamp((micros[1] + (list_sum(micros) - micros[1]::HUGEINT * n) // n)::BIGINT) AS mean,
       cuts[1] AS min_value, cuts[2] AS q1, cuts[3] AS median, cuts[4] AS q3, cuts[5] AS max_value
FROM cut
