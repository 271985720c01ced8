WITH copies AS (
    SELECT DISTINCT * FROM language_snapshots
    UNION ALL SELECT *, TIMESTAMP '2025-09-01 12:00:00' FROM languages
), changes AS (
    SELECT *, min(snapshot_at) OVER (PARTITION BY language_id) AS first_seen,
           (coalesce(language_name, ''), coalesce(popularity_score, -9999), coalesce(script_type, ''),
            coalesce(native_speakers_millions, -9999)) AS compared
    FROM copies
    QUALIFY compared IS DISTINCT FROM lag(compared) OVER (PARTITION BY language_id ORDER BY snapshot_at)
)
SELECT language_id, dense_rank() OVER (ORDER BY first_seen, language_id) AS language_sk,
       language_name, popularity_score, script_type, native_speakers_millions
FROM changes QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY language_id)
