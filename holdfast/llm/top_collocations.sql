WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), places AS (
    SELECT lang, unnest([words[i:i + 4] FOR i IN range(1, len(words) + 1)]) AS ahead
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), sizes AS (
    SELECT lang, count(*) AS n FROM places GROUP BY lang
), frequent AS MATERIALIZED (
    SELECT lang, array_to_string(ahead[1:size], ' ') AS phrase, size, count(*) AS f
    FROM places JOIN range(1, 6) AS lengths(size) ON size <= len(ahead)
    GROUP BY ALL
    HAVING f >= 100
), cuts AS (
    SELECT lang, phrase, f AS a, k,
           array_to_string(string_split(phrase, ' ')[1:k], ' ') AS head,
           array_to_string(string_split(phrase, ' ')[k + 1:], ' ') AS rest
    FROM frequent AS own JOIN range(1, 5) AS lengths(k) ON k < size
    WHERE NOT EXISTS (
        FROM frequent AS longer
        WHERE longer.lang = own.lang AND longer.f = own.f AND longer.size > own.size
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, rests.f AS r, n,
           (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN sizes ON sizes.lang = cuts.lang
    JOIN frequent AS heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN frequent AS rests ON rests.lang = cuts.lang AND rests.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
