"""DuckDB SQL that states what a corpus job returns, over the views of the same tables."""

# What `phrases.collocations` returns for the table `documents`.
COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
runs AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
grams AS (
    SELECT lang, size, array_to_string(w[i:i + size - 1], ' ') AS phrase
    FROM (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM runs), (VALUES (1), (2), (3)) AS s(size)
    WHERE i + size - 1 <= len(w)),
counts AS (SELECT lang, size, phrase, count(*) AS f FROM grams GROUP BY ALL),
words AS (SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM counts WHERE size = 1 GROUP BY lang),
candidates AS (SELECT *, string_split(phrase, ' ') AS w FROM counts WHERE size > 1 AND f >= 10),
cuts AS (
    SELECT c.lang, c.phrase, c.size, c.f AS a, k, l.f AS l, r.f AS r,
           CAST(1000000::HUGEINT * c.f * c.f // (l.f::HUGEINT * r.f) AS BIGINT) AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) AS c
    JOIN counts AS l ON l.lang = c.lang AND l.phrase = array_to_string(c.w[1:k], ' ')
    JOIN counts AS r ON r.lang = c.lang AND r.phrase = array_to_string(c.w[k + 1:], ' ')),
scored AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
holders AS (
    SELECT lang, phrase, max(f) AS longer
    FROM (SELECT lang, f, unnest([array_to_string(w[1:2], ' '), array_to_string(w[2:3], ' ')]) AS phrase
          FROM candidates WHERE size = 3)
    GROUP BY ALL)
SELECT s.lang, row_number() OVER (PARTITION BY s.lang ORDER BY score DESC, a DESC, encode(s.phrase)) AS rank,
       s.phrase, a, l, r, n, score
FROM scored AS s JOIN words USING (lang) LEFT JOIN holders AS h ON h.lang = s.lang AND h.phrase = s.phrase
WHERE h.longer IS NULL OR 100 * h.longer < 50 * a
QUALIFY rank <= 2000
"""
