WITH signups AS MATERIALIZED (
    SELECT DISTINCT * FROM landing_rows
    WHERE target_table = 'users' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
)
SELECT line_id, 'user_id' AS column_name, 'required' AS rule_name FROM signups WHERE user_id IS NULL
UNION ALL
SELECT line_id, 'signup_date', 'required' FROM signups
WHERE coalesce(json_type(payload, '$.signup_date'), 'NULL') = 'NULL'
UNION ALL
SELECT line_id, field, 'length'
FROM signups, (VALUES ('gender', 20), ('device_type', 20), ('country', 50), ('referral_source', 50),
                      ('learning_motivation', 50)) limits (field, max_length)
WHERE json_type(payload, '$.' || field) = 'VARCHAR' AND length(payload ->> field) > max_length
UNION ALL
SELECT line_id, 'age', 'range' FROM signups
WHERE json_type(payload, '$.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND trunc(try_cast(payload ->> 'age' AS DOUBLE)) NOT BETWEEN 18 AND 100
