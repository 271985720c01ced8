WITH earlier AS (
    SELECT DISTINCT * EXCLUDE (snapshot_at) FROM user_snapshots
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM user_snapshots)
)
SELECT user_id, if(user_id IN (SELECT user_id FROM earlier), 'update', 'insert') AS operation, * EXCLUDE (user_id)
FROM (FROM users EXCEPT FROM earlier)
UNION ALL
SELECT user_id, 'delete', * EXCLUDE (user_id) FROM earlier WHERE user_id NOT IN (SELECT user_id FROM users)
