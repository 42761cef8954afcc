SELECT title_id, row_number() OVER (PARTITION BY title_id ORDER BY place, item)::INT AS rank, item
FROM valid_titles JOIN fallback_pools USING (content_type)
WHERE item <> title_id
QUALIFY rank <= 70
