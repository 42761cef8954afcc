WITH RECURSIVE split AS (
    SELECT DISTINCT word, regexp_extract_all(word, '[\x{4e00}-\x{9fa5}]|[A-Za-z]+|[0-9]+') AS parts FROM search_words),
glyphs AS (SELECT word, len(parts) AS n, unnest(parts) AS glyph, generate_subscripts(parts, 1) AS i FROM split),
syllables AS (
    SELECT word, n, i, lower(coalesce(reading, g.glyph)) AS syllable
    FROM glyphs g LEFT JOIN char_readings r ON r.glyph = g.glyph AND unicode(r.glyph) > 127 AND reading <> ''),
spelled AS (
    SELECT word, n, i, syllable AS in_full, syllable[1] AS last_short, syllable[1] AS initials FROM syllables WHERE i = 1
    UNION ALL
    SELECT s.word, s.n, s.i, in_full || syllable, in_full || syllable[1], initials || syllable[1]
    FROM spelled p JOIN syllables s ON s.word = p.word AND s.i = p.i + 1),
typed AS (SELECT word, i, n, unnest([in_full, last_short, initials]) AS search_key FROM spelled)
SELECT kind, entry_id, search_key, left(word, i) AS highlight, round(0.7e0 * weight + 0.3e0 * i / n, 9) AS match_score
FROM search_words JOIN typed USING (word)
QUALIFY row_number() OVER (PARTITION BY kind, entry_id, search_key ORDER BY match_score DESC, highlight) = 1
