WITH terms AS (
    SELECT entry_id, lower(word) AS term, count(*)::INT AS tf
    FROM title_segmentation
    WHERE kind = 'clip' AND length(word) >= 2 AND NOT regexp_full_match(word, '[0-9]+')
    GROUP BY ALL),
counted AS (SELECT *, count(*) OVER (PARTITION BY term) AS df, count(DISTINCT entry_id) OVER () AS clips FROM terms),
scored AS (SELECT *, round(tf * ln(clips / df), 9) AS score FROM counted)
SELECT entry_id, row_number() OVER (PARTITION BY entry_id ORDER BY score DESC, term)::INT AS rank, term, tf, df, score
FROM scored
WHERE score > 0
QUALIFY rank <= 5
