WITH stacked AS (
    SELECT title_id, item, 'vectors' AS source, rank AS place FROM similar_by_vectors
    UNION ALL SELECT title_id, item, 'tags', 100 + rank FROM similar_by_tags
    UNION ALL SELECT title_id, item, 'fallback', 200 + rank FROM similar_fallback),
firsts AS (SELECT * FROM stacked QUALIFY place = min(place) OVER (PARTITION BY title_id, item))
SELECT title_id, row_number() OVER (PARTITION BY title_id ORDER BY place)::INT AS rank, item, source
FROM firsts
QUALIFY rank <= 60
