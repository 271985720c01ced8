WITH copies AS (
    SELECT *, min(snapshot_at) OVER (PARTITION BY language_id) AS first_seen
    FROM (SELECT DISTINCT * FROM language_snapshots
          UNION ALL SELECT *, TIMESTAMP '2025-09-01 12:00:00' FROM languages)
)
SELECT language_id, dense_rank() OVER (ORDER BY first_seen, language_id) AS language_sk,
       language_name, popularity_score, script_type, native_speakers_millions
FROM copies QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY language_id)
