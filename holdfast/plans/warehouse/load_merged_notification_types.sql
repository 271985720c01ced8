WITH sent AS (
    -- DuckDB lower-cases letter by letter, so the dotted capital I is first taken apart.
    SELECT notification_id, notification_type AS spelling,
           replace(lower(replace(rtrim(spelling, ' '), chr(304), 'I' || chr(775))), 'ς', 'σ') AS category,
           if(arrived_at <= TIMESTAMP '2025-06-01 12:00:00', 1, 2) AS run_no
    FROM notifications
), named AS (
    SELECT category, spelling AS notification_type, run_no AS first_run
    FROM sent WHERE spelling IS NOT NULL GROUP BY category, spelling, run_no
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY run_no, count(*) DESC, spelling) = 1
), types AS (
    SELECT *, row_number() OVER (ORDER BY first_run, notification_type) AS notification_type_sk FROM named
)
SELECT notification_id, notification_type_sk, notification_type, first_run, run_no
FROM sent LEFT JOIN types USING (category)
