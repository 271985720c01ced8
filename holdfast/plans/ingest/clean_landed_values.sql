WITH lines AS MATERIALIZED (
    SELECT DISTINCT * FROM landing_rows WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), sent AS (
    SELECT *, CASE WHEN json_type(payload, '$.' || field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   THEN (payload ->> field)::DOUBLE END AS number
    FROM lines JOIN (VALUES ('users', 'age'), ('daily_activity', 'time_spent_minutes'),
                            ('sessions', 'accuracy_percentage')) fields (target_table, field) USING (target_table)
)
SELECT line_id, target_table,
       CASE WHEN field = 'age' AND number IS NOT NULL
            THEN least(greatest(round_even(number, 0), 18), 100)::INT END AS age,
       CASE WHEN target_table = 'users' AND json_type(payload, '$.country') = 'VARCHAR'
            THEN substr(payload ->> 'country', 1, 49) END AS country,
       CASE WHEN field = 'time_spent_minutes' THEN if(number < 0, 0, number) END AS time_spent_minutes,
       CASE WHEN field = 'accuracy_percentage' AND number IS NOT NULL
            THEN least(greatest(number, 50), 100) END AS accuracy_percentage
FROM sent
