WITH copies AS (
    SELECT DISTINCT * FROM user_snapshots
    UNION ALL SELECT *, TIMESTAMP '2025-09-01 12:00:00' FROM users
), hashed AS (
    SELECT *, sha256(concat_ws('|', user_id, coalesce(signup_date::VARCHAR, ''), coalesce(age::VARCHAR, ''),
               coalesce(gender, ''), coalesce(country, ''), coalesce(device_type, ''),
               coalesce(referral_source, ''), coalesce(learning_motivation, ''),
               coalesce(email_verified::INT::VARCHAR, ''), coalesce(plus_subscribed::INT::VARCHAR, '')))
           AS record_hash
    FROM copies
), changes AS (
    SELECT * FROM hashed
    QUALIFY record_hash IS DISTINCT FROM lag(record_hash) OVER (PARTITION BY user_id ORDER BY snapshot_at)
)
SELECT user_id, snapshot_at AS effective_from,
       lead(snapshot_at) OVER (PARTITION BY user_id ORDER BY snapshot_at) AS effective_to,
       effective_to IS NULL AS is_current, row_number() OVER (ORDER BY snapshot_at, user_id) AS user_sk,
       signup_date, age, gender, country, device_type, referral_source, learning_motivation,
       email_verified, plus_subscribed, record_hash
FROM changes
