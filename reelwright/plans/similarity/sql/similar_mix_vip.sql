WITH paid AS (SELECT title_id, content_type FROM valid_titles WHERE vip),
scored AS (
    SELECT title_id, item, 'vectors' AS source, 1 AS turn, similarity FROM vector_cosines
    UNION ALL SELECT title_id, item, 'tags', 2, similarity FROM tag_cosines
    UNION ALL SELECT title_id, item, 'fallback', 3, -place FROM paid JOIN fallback_pools USING (content_type)),
stacked AS (
    SELECT *, row_number() OVER (PARTITION BY title_id, turn ORDER BY similarity DESC, item) AS place
    FROM scored
    WHERE title_id IN (SELECT title_id FROM paid) AND item IN (SELECT title_id FROM paid) AND item <> title_id
    QUALIFY place <= if(source = 'fallback', 70, 60)),
firsts AS (SELECT * FROM stacked QUALIFY turn = min(turn) OVER (PARTITION BY title_id, item))
SELECT title_id, row_number() OVER (PARTITION BY title_id ORDER BY turn, place)::INT AS rank, item, source
FROM firsts
QUALIFY rank <= 60
