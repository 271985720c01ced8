SELECT skill_practiced, count(*) AS session_count,
       row_number() OVER (ORDER BY count(*) DESC, skill_practiced)::INT AS list_position
FROM sessions WHERE skill_practiced IS NOT NULL GROUP BY skill_practiced
