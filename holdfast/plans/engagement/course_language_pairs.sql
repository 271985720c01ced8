SELECT t.language_id AS target_language_id, b.language_id AS base_language_id,
       row_number() OVER (ORDER BY t.language_id, b.language_id)::INT AS pair_no,
       t.language_name AS target_name, b.language_name AS base_name
FROM languages t JOIN (FROM languages ORDER BY language_id LIMIT 6) b ON t.language_id <> b.language_id
QUALIFY pair_no <= 100
