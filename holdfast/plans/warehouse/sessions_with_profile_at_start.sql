SELECT session_id, s.user_id, snapshot_at AS profile_at, country, device_type, plus_subscribed
FROM sessions s LEFT JOIN user_snapshots p ON p.user_id = s.user_id AND snapshot_at <= session_start
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY snapshot_at DESC) = 1
