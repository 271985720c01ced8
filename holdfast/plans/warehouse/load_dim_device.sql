WITH devices AS (
    SELECT upper(device_type) AS device_type, min(snapshot_at) AS first_seen_at
    FROM (FROM user_snapshots UNION ALL SELECT *, TIMESTAMP '2025-09-01 12:00:00' FROM users)
    WHERE device_type IS NOT NULL GROUP BY 1
)
SELECT device_type, row_number() OVER (ORDER BY first_seen_at, device_type) AS device_sk, first_seen_at FROM devices
