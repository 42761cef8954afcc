SELECT title_id, row_number() OVER (PARTITION BY title_id ORDER BY similarity DESC, item)::INT AS rank, item, similarity
FROM tag_cosines
QUALIFY rank <= 60
